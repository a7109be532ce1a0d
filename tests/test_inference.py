"""Batch inference: one call per distinct request, earlier answers reused, failures
kept as data."""

from textweave.operators.inference import batch_inference


def make_model():
    # A made-up model for the test: it echoes its settings and fails on empty prompts.
    def generate(prompt, temperature):
        if not prompt:
            raise ValueError("empty prompt")
        return f"{prompt[:3]}@{temperature}"
    return generate


def test_requests_answers_and_failures(spark):
    prompts = spark.createDataFrame([(1, "alpha"), (2, "alpha"), (3, ""), (4, None), (5, "beta")],
                                    "id long, prompt string")
    grid = spark.createDataFrame([(0.1,), (0.9,)], "temperature double")
    out = batch_inference(prompts, grid, make_model).collect()
    assert len(out) == 10
    by = {(r["id"], r["temperature"]): r for r in out}
    assert by[(1, 0.1)]["request_id"] == by[(2, 0.1)]["request_id"] != by[(1, 0.9)]["request_id"]
    assert by[(1, 0.9)]["output"] == "alp@0.9" and by[(1, 0.9)]["error"] is None
    assert by[(3, 0.1)]["output"] is None and by[(3, 0.1)]["error"].startswith("ValueError")
    assert by[(4, 0.1)]["output"] is None and by[(4, 0.1)]["error"] is not None


def test_done_requests_are_not_sent_again(spark):
    prompts = spark.createDataFrame([(1, "alpha"), (2, "beta")], "id long, prompt string")
    grid = spark.createDataFrame([(0.5,)], "temperature double")
    first = batch_inference(prompts, grid, make_model).filter("id = 1").select("request_id", "output", "error")
    saved = first.selectExpr("request_id", "'from an earlier run' AS output", "error")
    again = {r["id"]: r["output"] for r in batch_inference(prompts, grid, make_model, done=saved).collect()}
    assert again == {1: "from an earlier run", 2: "bet@0.5"}
