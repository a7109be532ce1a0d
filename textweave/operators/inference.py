"""Batch inference with a caller's language model.

Every (prompt, parameter setting) pair is a request.  Requests are keyed by a hash of
their prompt and parameters, so a prompt repeated across rows runs once; requests
already answered in an earlier run can be passed in and are skipped, which makes a
failed or interrupted run cheap to resume.  The model runs in ``mapInPandas``: each
Python worker loads it once and calls it for every request of its partition.  A call
that raises is recorded in the ``error`` column instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textweave.session import ship_with_tasks

RESULT_SCHEMA = "request_id string, output string, error string"
# A grid is a short list of generation settings; it is broadcast, so its size is checked.
MAX_GRID_ROWS = 10_000


def request_key(prompt_col: str, param_cols: Sequence[str]):
    """A stable id of one request: SHA-256 of its prompt and parameters as JSON."""
    return F.sha2(F.to_json(F.struct(F.col(prompt_col).alias("p"), *[F.col(c) for c in param_cols])), 256)


def _call_model(make_model: Callable, prompt_col: str, param_cols: Sequence[str]):
    def run(batches):
        import pandas as pd
        generate = make_model()
        for pdf in batches:
            outputs, errors = [], []
            for row in pdf.itertuples(index=False):
                params = {c: getattr(row, c) for c in param_cols}
                try:
                    outputs.append(generate(getattr(row, prompt_col), **params))
                    errors.append(None)
                except Exception as exc:  # the model's failure is data, not a job failure
                    outputs.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"request_id": pdf["request_id"], "output": outputs, "error": errors})
    return run


def batch_inference(prompts: DataFrame, grid: DataFrame, make_model: Callable,
                    prompt_col: str = "prompt", done: DataFrame | None = None) -> DataFrame:
    """Run ``make_model()``'s generate function over every prompt and every row of the
    parameter ``grid``.

    ``make_model`` is called once per Python worker task and returns
    ``generate(prompt, **params) -> str``, where params are the grid's columns.
    ``done`` is an optional earlier result table with ``request_id``, ``output`` and
    ``error``; its requests are not sent again.  Returns every prompt row crossed with
    the grid, with ``request_id``, ``output`` and ``error``.  The grid is a short
    list of settings, so it is broadcast to the prompts."""
    ship_with_tasks()
    n_settings = grid.count()
    if n_settings > MAX_GRID_ROWS:
        raise ValueError(f"parameter grid has {n_settings} rows; at most {MAX_GRID_ROWS} are broadcast")
    param_cols = list(grid.columns)
    requests = prompts.crossJoin(F.broadcast(grid)).withColumn("request_id", request_key(prompt_col, param_cols))
    todo = requests.select("request_id", prompt_col, *param_cols).dropDuplicates(["request_id"])
    if done is not None:
        todo = todo.join(done.select("request_id"), "request_id", "left_anti")
    results = todo.mapInPandas(_call_model(make_model, prompt_col, param_cols), RESULT_SCHEMA)
    if done is not None:
        results = results.unionByName(done.select("request_id", "output", "error"))
    return requests.join(results, "request_id", "left")
