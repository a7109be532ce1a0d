"""Jobs around language-model calls: reply validation and failure counts,
generation statistics, prompt-variant agreement, ticket normalisation, prompt
rendering, few-shot prompts, conversation history, preferences, refinement
prompts, a trained ticket classifier, batch inference with a caller's model and
sentence-level answers from a context.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textweave.functions.text import normalize_strip, plain_words, sentences, strip_ws
from textweave.operators.search import best_sentences, nearest_examples
from textweave.sources.tables import read_table

CATEGORIES = ["account", "billing", "other", "technical"]
PRIORITIES = ["alta", "baja", "media"]
REPLY_FIELDS = ["mensaje", "categoria", "prioridad", "requiere_revision_humana", "justificacion"]


def validate(replies: DataFrame) -> DataFrame:
    """Per reply: whether it is one JSON object with the five required fields of the
    right types and allowed values, the first failing reason ('null', 'not_json',
    'missing_field', 'bad_type', 'bad_value'), and the parsed category, priority and wish for a
    person's review when valid.  Parsing is Spark's variant type, so a reply is parsed once."""
    # As the only element of an array, a reply with anything after its object doesn't parse.
    alone = F.try_parse_json(F.concat(F.lit("["), F.col("reply_text"), F.lit("]")))
    v = F.when(F.try_variant_get(alone, "$[1]", "variant").isNull(), F.try_variant_get(alone, "$[0]", "variant"))
    is_obj = F.schema_of_variant(v).startswith("OBJECT")
    kinds = {f: F.schema_of_variant(F.try_variant_get(v, f"$.{f}", "variant")) for f in REPLY_FIELDS}
    want = {"mensaje": "STRING", "categoria": "STRING", "prioridad": "STRING",
            "requiere_revision_humana": "BOOLEAN", "justificacion": "STRING"}
    missing = F.lit(False)
    for f in REPLY_FIELDS:
        missing = missing | F.col(f"__p_{f}").isNull()
    bad_type = F.lit(False)
    for f, k in want.items():
        bad_type = bad_type | (F.col(f"__p_{f}") != F.lit(k))
    cat = F.try_variant_get(v, "$.categoria", "string")
    pri = F.try_variant_get(v, "$.prioridad", "string")
    staged = replies.select(
        "reply_id", "ticket_id", "variant", F.col("reply_text"), v.alias("__v"), is_obj.alias("__obj"),
        *[F.when(F.try_variant_get(v, f"$.{f}", "variant").isNotNull(), kinds[f]).alias(f"__p_{f}")
          for f in REPLY_FIELDS],
        cat.alias("__cat"), pri.alias("__pri"), F.try_variant_get(v, "$.requiere_revision_humana", "boolean").alias("__review"))
    bad_value = ~F.col("__cat").isin(*CATEGORIES) | ~F.col("__pri").isin(*PRIORITIES)
    reason = (F.when(F.col("reply_text").isNull(), F.lit("null"))
              .when(F.col("__v").isNull() | ~F.col("__obj"), F.lit("not_json"))
              .when(missing, F.lit("missing_field"))
              .when(bad_type, F.lit("bad_type"))
              .when(bad_value, F.lit("bad_value")))
    out = staged.select("reply_id", "ticket_id", "variant", reason.alias("reason"), "__cat", "__pri", "__review")
    return out.select("reply_id", "ticket_id", "variant", F.col("reason").isNull().alias("valid"), "reason",
                      F.when(F.col("reason").isNull(), F.col("__cat")).alias("category"),
                      F.when(F.col("reason").isNull(), F.col("__pri")).alias("priority"),
                      F.when(F.col("reason").isNull(), F.col("__review")).alias("asks_review"))


def validate_replies(spark: SparkSession, root: str) -> DataFrame:
    """Validity, first failure reason and parsed labels of every model reply."""
    return validate(read_table(spark, root, "model_replies")).drop("variant", "asks_review")


def reply_failure_counts(spark: SparkSession, root: str) -> DataFrame:
    """Invalid replies per (variant, reason) and their share of the variant's replies."""
    v = validate(read_table(spark, root, "model_replies"))
    per = v.groupBy("variant").agg(F.count("*").alias("__all"),
                                   F.count_if(F.col("reason").isNotNull()).alias("__bad"))
    bad = v.filter(F.col("reason").isNotNull()).groupBy("variant", "reason").agg(
        F.count("*").cast("bigint").alias("n_replies"))
    return bad.join(per, "variant").select("variant", "reason", "n_replies",
                                           (F.col("n_replies") / F.col("__all")).alias("share"))


def generation_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per (variant, temperature, top_p): reply count, mean length, mean distinct
    words, repetition share and share of replies cut off mid-sentence."""
    r = read_table(spark, root, "model_replies").filter(F.col("reply_text").isNotNull())
    words = plain_words("reply_text")
    per = r.select("variant", "temperature", "top_p", F.length("reply_text").alias("chars"),
                   F.size(words).alias("nw"), F.size(F.array_distinct(words)).alias("nu"),
                   (~strip_ws("reply_text").rlike(r"[.!?}`]$")).alias("cut"))
    return per.groupBy("variant", "temperature", "top_p").agg(
        F.count("*").cast("bigint").alias("n_replies"), F.avg("chars").alias("mean_chars"),
        F.avg("nu").alias("mean_unique_words"),
        F.when(F.sum("nw") > 0, 1.0 - F.sum("nu") / F.sum("nw")).alias("repetition_share"),
        F.avg(F.col("cut").cast("double")).alias("cutoff_share"))


def label_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per ticket labelled by at least two prompt variants: how many variants and
    distinct labels, whether they agree, and the labels."""
    v = validate(read_table(spark, root, "model_replies")).filter("valid")
    counts = v.groupBy("ticket_id", "variant", "category").agg(F.count("*").alias("c"))
    label = counts.groupBy("ticket_id", "variant").agg(
        F.min_by("category", F.struct(-F.col("c"), F.col("category"))).alias("label"))
    per = label.groupBy("ticket_id").agg(F.count("*").cast("bigint").alias("n_variants"),
                                         F.sort_array(F.collect_set("label")).alias("labels"))
    return per.filter(F.col("n_variants") >= 2).select(
        "ticket_id", "n_variants", F.size("labels").cast("bigint").alias("n_labels"),
        (F.size("labels") == 1).alias("agree"), "labels")


def normalize_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Ticket text with white space collapsed, trimmed, punctuation removed and
    lower-cased, in that order."""
    return read_table(spark, root, "support_tickets").select("ticket_id", normalize_strip("text").alias("text"))


# ---------------------------------------------------------------- prompts

def fill_template(body: Column, values: dict[str, Column]) -> Column:
    """Fill a template's {name} placeholders in one pass: known names get their
    value (NULL becomes ''), unknown placeholders of the template become ''.  Text
    inserted from the data is never itself treated as a template."""
    out = body
    marks = {}
    for i, name in enumerate(values):
        marks[name] = f"\x01{i}\x01"
        out = F.replace(out, F.lit("{" + name + "}"), F.lit(marks[name]))
    out = F.regexp_replace(out, r"\{[A-Za-z_][A-Za-z0-9_]*\}", "")
    for name, value in values.items():
        out = F.replace(out, F.lit(marks[name]), F.coalesce(value, F.lit("")))
    return out


def _template(spark, root, name: str) -> DataFrame:
    # One row: joined to every ticket by broadcast (the template table is fixed and tiny).
    return F.broadcast(read_table(spark, root, "prompt_templates").filter(F.col("name") == name)
                       .select(F.col("body").alias("__body")))


def render_prompts(spark: SparkSession, root: str) -> DataFrame:
    """The plain task template filled once per support ticket."""
    t = read_table(spark, root, "support_tickets")
    j = t.crossJoin(_template(spark, root, "plain"))
    return j.select("ticket_id", fill_template(F.col("__body"), {
        "task": F.lit("Classify this ticket"), "context": F.col("text"),
        "constraints": F.lit("Answer in Spanish"), "output_format": F.lit("JSON")}).alias("prompt"))


def few_shot_prompts(spark: SparkSession, root: str, per_label: int = 2) -> DataFrame:
    """Classification prompts for unlabelled tickets with the first ``per_label``
    labelled tickets of each category as numbered examples."""
    t = read_table(spark, root, "support_tickets")
    labelled = t.filter(F.col("category").isNotNull())
    w = Window.partitionBy("category").orderBy("ticket_id")
    ex = labelled.withColumn("r", F.row_number().over(w)).filter(F.col("r") <= per_label)
    block = ex.agg(F.sort_array(F.collect_list(F.struct("category", "ticket_id", "text"))).alias("ex"))
    lines = F.transform("ex", lambda s, i: F.concat((i + 1).cast("string"), F.lit(". "), s["text"],
                                                     F.lit(" => "), s["category"]))
    block = block.select(F.lit(", ".join(sorted(CATEGORIES))).alias("__labels"),
                         F.array_join(lines, "\n").alias("__examples"))
    j = (t.filter(F.col("category").isNull()).crossJoin(F.broadcast(block))
         .crossJoin(_template(spark, root, "classify")))
    return j.select("ticket_id", fill_template(F.col("__body"), {
        "labels": F.col("__labels"), "examples": F.col("__examples"), "message": F.col("text")}).alias("prompt"))


def similar_tickets(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """For each ticket without a category the ``k`` labelled tickets most like it, as examples for
    a prompt or a person."""
    t = read_table(spark, root, "support_tickets")
    labelled = t.filter(F.col("category").isNotNull())
    near = nearest_examples(t.filter(F.col("category").isNull()), labelled, "ticket_id", "text", k)
    return near.join(labelled.select(F.col("ticket_id").alias("example_id"), "category"), "example_id").select(
        "ticket_id", "rank", "example_id", "category", "score")


def conversation_history(spark: SparkSession, root: str, window: int = 6, sep: str = "\n") -> DataFrame:
    """For each user turn, the previous ``window`` messages of its conversation,
    oldest first, as 'role: text' lines."""
    c = read_table(spark, root, "conversations")
    one = c.groupBy("conv_id", "turn").agg(F.min(F.struct("role", "text")).alias("m")) \
        .select("conv_id", "turn", "m.role", "m.text")
    w = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(-window, -1)
    hist = one.withColumn("__h", F.collect_list(F.concat(F.col("role"), F.lit(": "), F.coalesce("text", F.lit(""))))
                          .over(w))
    return hist.filter(F.col("role") == "user").select("conv_id", "turn", F.array_join("__h", sep).alias("history"))


PREFERENCE_DEFAULTS = {"tone": "neutral", "audience": "general", "preferred_format": "paragraph"}


def resolve_preferences(spark: SparkSession, root: str) -> DataFrame:
    """Current value of each preference per namespace, or its default when none was
    written or the latest write cleared it."""
    log = read_table(spark, root, "preference_log").dropDuplicates(["namespace", "pref_key", "version"])
    keys = spark.createDataFrame(list(PREFERENCE_DEFAULTS.items()), "pref_key string, default string")
    latest = (log.join(F.broadcast(keys.select("pref_key")), "pref_key")
              .groupBy("namespace", "pref_key").agg(F.max_by("value", "version").alias("v")))
    grid = log.select("namespace").distinct().crossJoin(F.broadcast(keys))
    j = grid.join(latest, ["namespace", "pref_key"], "left")
    v = strip_ws("v")
    return j.select("namespace", "pref_key", F.coalesce(v, F.col("default")).alias("value"),
                    v.isNull().alias("is_default"))


def refinement_prompts(spark: SparkSession, root: str, namespaces: DataFrame | None = None) -> DataFrame:
    """Two-stage prompts per user turn: a clarifying prompt built from the request
    and the namespace's preferences, and a refining prompt with the history and the
    answers given since that request.  A conversation's user turns alternate
    request and answers; a new request (a turn ending in '?') starts a new episode
    and clears earlier answers.  ``namespaces`` (conv_id, namespace; one row for each
    conversation) tells whose preferences a conversation uses; one without a namespace, or
    whose namespace has no stored preferences, uses the defaults."""
    c = read_table(spark, root, "conversations")
    hist = conversation_history(spark, root)
    one = c.groupBy("conv_id", "turn").agg(F.min(F.struct("role", "text")).alias("m")) \
        .select("conv_id", "turn", "m.role", "m.text")
    users = one.filter(F.col("role") == "user")
    w = Window.partitionBy("conv_id").orderBy("turn")
    is_request = F.trim(F.coalesce("text", F.lit(""))).endswith("?") | (F.row_number().over(w) == 1)
    users = users.withColumn("__req", is_request.cast("int"))
    users = users.withColumn("episode", F.sum("__req").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    we = Window.partitionBy("conv_id", "episode").orderBy("turn")
    users = (users.withColumn("request", F.first(F.when(F.col("__req") == 1, F.col("text")), ignorenulls=True).over(we))
             .withColumn("answers", F.collect_list(F.when(F.col("__req") == 0, F.col("text")))
                         .over(we.rowsBetween(Window.unboundedPreceding, 0))))
    prefs = resolve_preferences(spark, root).groupBy("namespace").agg(
        F.array_join(F.sort_array(F.collect_list(F.concat("pref_key", F.lit("="), "value"))), ", ").alias("prefs"))
    default_prefs = ", ".join(f"{k}={v}" for k, v in sorted(PREFERENCE_DEFAULTS.items()))
    templates = read_table(spark, root, "prompt_templates")
    clar = F.broadcast(templates.filter(F.col("name") == "clarify").select(F.col("body").alias("__clarify")))
    ref = F.broadcast(templates.filter(F.col("name") == "refine").select(F.col("body").alias("__refine")))
    if namespaces is None:
        namespaces = spark.createDataFrame([], "conv_id bigint, namespace string")
    j = (users.join(hist, ["conv_id", "turn"], "left").join(namespaces, "conv_id", "left")
         .join(prefs, "namespace", "left").crossJoin(clar).crossJoin(ref))
    p = F.coalesce("prefs", F.lit(default_prefs))
    return j.select(
        "conv_id", "turn", "episode",
        fill_template(F.col("__clarify"), {"request": F.col("request"), "n_questions": F.lit("3"),
                                           "preferences": p}).alias("clarify_prompt"),
        fill_template(F.col("__refine"), {"preferences": p, "history": F.col("history"),
                                          "request": F.col("request"),
                                          "answers": F.array_join("answers", "\n")}).alias("refine_prompt"))


# ---------------------------------------------------------------- models

def fit_text_classifier(labelled: DataFrame, text_col: str = "text", label_col: str = "category"):
    """Fit an MLlib pipeline (tokens, term counts, IDF, multinomial logistic
    regression) on labelled texts.  Text is lower-cased by the tokenizer, so the
    case of a text never changes its label."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import IDF, CountVectorizer, RegexTokenizer, StringIndexer

    pipe = Pipeline(stages=[
        RegexTokenizer(inputCol=text_col, outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        CountVectorizer(inputCol="tokens", outputCol="tf", minDF=1.0, vocabSize=2**31 - 1),
        IDF(inputCol="tf", outputCol="features"),
        StringIndexer(inputCol=label_col, outputCol="label", stringOrderType="alphabetAsc"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ])
    return pipe.fit(labelled)


def predict_labels(model, df: DataFrame, id_col: str) -> DataFrame:
    """(id, label, score) for every row: the predicted label and its probability.
    The label-indexing stage is skipped, so unlabelled rows are scored too."""
    from pyspark.ml.functions import vector_to_array

    stages = model.stages
    labels = stages[3].labels
    scored = stages[4].transform(stages[2].transform(stages[1].transform(stages[0].transform(df))))
    names = F.array(*[F.lit(x) for x in labels])
    return scored.select(id_col, F.element_at(names, F.col("prediction").cast("int") + 1).alias("label"),
                         F.array_max(vector_to_array("probability")).alias("score"))


def classify_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Train a text classifier on labelled tickets whose ticket_id mod 5 is not 0
    (the labelled tickets with ticket_id mod 5 = 0 are held out for evaluation) and
    label every ticket with the model's confidence."""
    t = read_table(spark, root, "support_tickets").select("ticket_id", "text", "category")
    train = t.filter(F.col("category").isNotNull() & (F.col("ticket_id") % 5 != 0))
    return predict_labels(fit_text_classifier(train), t, "ticket_id")


def most_frequent(column: str, values: list[str]) -> Column:
    """Aggregate: the value found most often, the smaller one on a tie; null if none is found."""
    counts = [F.struct((-F.count_if(F.col(column) == v)).alias("n"), F.lit(v).alias("value")) for v in values]
    best = F.array_min(F.array(*counts))
    return F.when(best["n"] < 0, best["value"])


def ticket_triage(spark: SparkSession, root: str) -> DataFrame:
    """Where every support ticket goes: category and priority from its own label or, without one, from
    most of the model's valid replies, and whether a person must look at it: because one of the two
    is unknown or a reply asks for it."""
    valid = validate(read_table(spark, root, "model_replies")).where("valid")
    voted = valid.groupBy("ticket_id").agg(
        most_frequent("category", CATEGORIES).alias("voted_category"), most_frequent("priority", PRIORITIES).alias("voted_priority"),
        F.count("*").alias("n_valid"), F.bool_or("asks_review").alias("asks_review"))
    t = read_table(spark, root, "support_tickets").select("ticket_id", "category", "priority").join(voted, "ticket_id", "left")
    category, priority = F.coalesce("category", "voted_category"), F.coalesce("priority", "voted_priority")
    return t.select("ticket_id", category.alias("category"), priority.alias("priority"),
                    F.when(F.col("category").isNotNull(), "label").when(F.col("voted_category").isNotNull(), "model").otherwise("none").alias("source"),
                    F.coalesce("n_valid", F.lit(0)).cast("long").alias("n_valid"),
                    (category.isNull() | priority.isNull() | F.coalesce("asks_review", F.lit(False))).alias("needs_review"))


def reply_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How well each prompt variant classifies tickets: precision, recall and F1 per category
    and the variant's accuracy, over valid replies to tickets that people have labelled."""
    labels = read_table(spark, root, "support_tickets").where("category is not null").select("ticket_id", F.col("category").alias("label"))
    valid = validate(read_table(spark, root, "model_replies")).where("valid").select("ticket_id", "variant", F.col("category").alias("given"))
    pairs = valid.join(labels, "ticket_id").groupBy("variant", "label", "given").agg(F.count("*").alias("n"))
    total = pairs.groupBy("variant").agg((F.sum(F.when(F.col("label") == F.col("given"), F.col("n")).otherwise(0)) / F.sum("n")).alias("accuracy"))
    count = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    true, given = F.col("label") == F.col("category"), F.col("given") == F.col("category")
    counts = (pairs.select("*", F.explode(F.array_distinct(F.array("label", "given"))).alias("category")).groupBy("variant", "category")
              .agg(count(true).alias("n_true"), count(given).alias("n_predicted"), count(true & given).alias("n_right")))
    return counts.join(total, "variant").select(
        "variant", "category", "n_true", "n_predicted", "n_right", F.try_divide("n_right", "n_predicted").alias("precision"),
        F.try_divide("n_right", "n_true").alias("recall"), (2 * F.col("n_right") / (F.col("n_true") + F.col("n_predicted"))).alias("f1"), "accuracy")


def answer_from_context(contexts: DataFrame, questions: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The sentence of each question's context that answers it best.

    contexts: one text per id; questions: id and question, any number for each text.  Questions
    without a term in common with their context have no row."""
    sents = contexts.select(id_col, F.posexplode(sentences(text_col)).alias("sent_no", "sentence"))
    return best_sentences(sents, questions, id_col)


# Reference SQL over DuckDB views of the same tables, used by the tests.

VALIDATE_REPLIES_SQL = """
WITH p AS (
  SELECT reply_id, ticket_id, variant, reply_text,
         CASE WHEN reply_text IS NOT NULL AND json_valid(trim(reply_text)) THEN trim(reply_text)::JSON END AS j
  FROM model_replies),
k AS (
  SELECT *, json_type(j) AS jt,
         json_type(j, '$.mensaje') AS t1, json_type(j, '$.categoria') AS t2, json_type(j, '$.prioridad') AS t3,
         json_type(j, '$.requiere_revision_humana') AS t4, json_type(j, '$.justificacion') AS t5,
         j ->> '$.categoria' AS cat, j ->> '$.prioridad' AS pri
  FROM p),
v AS (
  SELECT reply_id, ticket_id, variant, cat, pri, CASE
    WHEN reply_text IS NULL THEN 'null'
    WHEN j IS NULL OR jt <> 'OBJECT' THEN 'not_json'
    WHEN t1 IS NULL OR t2 IS NULL OR t3 IS NULL OR t4 IS NULL OR t5 IS NULL THEN 'missing_field'
    WHEN t1 <> 'VARCHAR' OR t2 <> 'VARCHAR' OR t3 <> 'VARCHAR' OR t4 <> 'BOOLEAN' OR t5 <> 'VARCHAR'
      THEN 'bad_type'
    WHEN cat NOT IN ('billing', 'technical', 'account', 'other') OR pri NOT IN ('alta', 'media', 'baja')
      THEN 'bad_value'
  END AS reason
  FROM k)
SELECT reply_id, ticket_id, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL THEN cat END AS category, CASE WHEN reason IS NULL THEN pri END AS priority
FROM v
"""

_VALIDATED_SQL = VALIDATE_REPLIES_SQL.replace(
    "SELECT reply_id, ticket_id, reason IS NULL AS valid,", "SELECT reply_id, ticket_id, variant, reason IS NULL AS valid,")

REPLY_FAILURE_COUNTS_SQL = """
WITH v AS ({validated}),
a AS (SELECT variant, count(*) AS n_all FROM v GROUP BY variant)
SELECT v.variant, reason, count(*)::BIGINT AS n_replies, count(*) / any_value(n_all) AS share
FROM v JOIN a USING (variant) WHERE reason IS NOT NULL GROUP BY v.variant, reason
""".replace("{validated}", _VALIDATED_SQL)

GENERATION_METRICS_SQL = r"""
WITH r AS (
  SELECT variant, temperature, top_p, reply_text,
         regexp_extract_all(lower(reply_text), '[\p{L}\p{N}]+') AS w
  FROM model_replies WHERE reply_text IS NOT NULL),
x AS (
  SELECT variant, temperature, top_p, length(reply_text) AS chars, len(w) AS nw, len(list_distinct(w)) AS nu,
         NOT regexp_matches(trim(reply_text), '[.!?}`]$') AS cut
  FROM r)
SELECT variant, temperature, top_p, count(*)::BIGINT AS n_replies, avg(chars) AS mean_chars,
       avg(nu) AS mean_unique_words,
       CASE WHEN sum(nw) > 0 THEN 1 - sum(nu) / sum(nw) END AS repetition_share,
       avg(cut::INT) AS cutoff_share
FROM x GROUP BY variant, temperature, top_p
"""

LABEL_AGREEMENT_SQL = """
WITH v AS (SELECT * FROM ({validated}) WHERE valid),
c AS (SELECT ticket_id, variant, category, count(*) AS n FROM v GROUP BY ALL),
l AS (SELECT ticket_id, variant, arg_min(category, (-n, category)) AS label FROM c GROUP BY ALL)
SELECT ticket_id, count(*)::BIGINT AS n_variants, count(DISTINCT label)::BIGINT AS n_labels,
       count(DISTINCT label) = 1 AS agree, list_sort(list_distinct(list(label))) AS labels
FROM l GROUP BY ticket_id HAVING count(*) >= 2
""".replace("{validated}", _VALIDATED_SQL)

SIMILAR_TICKETS_SQL = r"""
WITH t AS (SELECT ticket_id, category, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM support_tickets),
c AS (SELECT ticket_id, category, term, count(*) AS tf FROM t GROUP BY ALL),
d AS (SELECT term, count(*) AS df FROM c GROUP BY term),
w AS (SELECT ticket_id, category, term, tf * (ln((1 + (SELECT count(*) FROM support_tickets)) / (1 + df)) + 1) AS w
      FROM c JOIN d USING (term)),
v AS (SELECT ticket_id, category, term, w / sqrt(sum(w * w) OVER (PARTITION BY ticket_id)) AS w FROM w),
s AS (SELECT a.ticket_id, b.ticket_id AS example_id, b.category, sum(a.w * b.w) AS score
      FROM v a JOIN v b USING (term) WHERE a.category IS NULL AND b.category IS NOT NULL GROUP BY ALL),
r AS (SELECT ticket_id, (row_number() OVER (PARTITION BY ticket_id ORDER BY round(score, 9) DESC, example_id))::INT AS rank,
             example_id, category, score FROM s)
SELECT * FROM r WHERE rank <= 3
"""

NORMALIZE_TICKETS_SQL = r"""
SELECT ticket_id,
       lower(regexp_replace(trim(regexp_replace(text, '\s+', ' ', 'g')), '[^\w\s]', '', 'g')) AS text
FROM support_tickets
"""

RESOLVE_PREFERENCES_SQL = """
WITH log AS (SELECT DISTINCT * FROM preference_log),
k(pref_key, dflt) AS (VALUES ('tone', 'neutral'), ('audience', 'general'), ('preferred_format', 'paragraph')),
latest AS (SELECT namespace, pref_key, arg_max_null(value, version) AS v FROM log GROUP BY ALL),
g AS (SELECT DISTINCT namespace FROM log)
SELECT g.namespace, k.pref_key, coalesce(trim(latest.v), k.dflt) AS value, latest.v IS NULL AS is_default
FROM g CROSS JOIN k LEFT JOIN latest ON latest.namespace = g.namespace AND latest.pref_key = k.pref_key
"""

CONVERSATION_HISTORY_SQL = """
WITH one AS (SELECT conv_id, turn, min((role, text)) AS m FROM conversations GROUP BY ALL),
r AS (SELECT conv_id, turn, m[1] AS role, m[2] AS text FROM one),
h AS (
  SELECT conv_id, turn, role,
         list(role || ': ' || text) OVER (PARTITION BY conv_id ORDER BY turn
                                          ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS lines
  FROM r)
SELECT conv_id, turn, coalesce(array_to_string(lines, chr(10)), '') AS history FROM h WHERE role = 'user'
"""

RENDER_PROMPTS_SQL = r"""
WITH t AS (
  SELECT regexp_replace(replace(replace(replace(replace(body,
           '{task}', chr(1) || 'a' || chr(1)), '{context}', chr(1) || 'b' || chr(1)),
           '{constraints}', chr(1) || 'c' || chr(1)), '{output_format}', chr(1) || 'd' || chr(1)),
         '\{[A-Za-z_][A-Za-z0-9_]*\}', '', 'g') AS body
  FROM prompt_templates WHERE name = 'plain')
SELECT ticket_id,
       replace(replace(replace(replace(t.body,
         chr(1) || 'a' || chr(1), 'Classify this ticket'), chr(1) || 'c' || chr(1), 'Answer in Spanish'),
         chr(1) || 'd' || chr(1), 'JSON'), chr(1) || 'b' || chr(1), coalesce(s.text, '')) AS prompt
FROM support_tickets s CROSS JOIN t
"""

FEW_SHOT_PROMPTS_SQL = r"""
WITH ex AS (
  SELECT category, ticket_id, text FROM (
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY ticket_id) AS r
    FROM support_tickets WHERE category IS NOT NULL) WHERE r <= 2),
n AS (SELECT row_number() OVER (ORDER BY category, ticket_id) AS i, category, text FROM ex),
b AS (SELECT string_agg(i::VARCHAR || '. ' || text || ' => ' || category, chr(10) ORDER BY i) AS examples FROM n),
t AS (
  SELECT regexp_replace(replace(replace(replace(body,
           '{labels}', chr(1) || 'a' || chr(1)), '{examples}', chr(1) || 'b' || chr(1)),
           '{message}', chr(1) || 'c' || chr(1)), '\{[A-Za-z_][A-Za-z0-9_]*\}', '', 'g') AS body
  FROM prompt_templates WHERE name = 'classify')
SELECT s.ticket_id,
       replace(replace(replace(t.body, chr(1) || 'a' || chr(1), 'account, billing, other, technical'),
         chr(1) || 'b' || chr(1), b.examples), chr(1) || 'c' || chr(1), coalesce(s.text, '')) AS prompt
FROM support_tickets s CROSS JOIN b CROSS JOIN t WHERE s.category IS NULL
"""

TICKET_TRIAGE_SQL = """
WITH v AS (
  SELECT t.*, (trim(r.reply_text)::JSON ->> '$.requiere_revision_humana')::BOOLEAN AS review
  FROM ({validated}) t JOIN model_replies r USING (reply_id) WHERE valid),
c AS (SELECT ticket_id, category, count(*) AS n FROM v GROUP BY ALL),
p AS (SELECT ticket_id, priority, count(*) AS n FROM v GROUP BY ALL),
bc AS (SELECT DISTINCT ON (ticket_id) ticket_id, category FROM c ORDER BY ticket_id, n DESC, category),
bp AS (SELECT DISTINCT ON (ticket_id) ticket_id, priority FROM p ORDER BY ticket_id, n DESC, priority),
a AS (SELECT ticket_id, count(*) AS n, bool_or(review) AS review FROM v GROUP BY ticket_id)
SELECT t.ticket_id, coalesce(t.category, bc.category) AS category, coalesce(t.priority, bp.priority) AS priority,
       CASE WHEN t.category IS NOT NULL THEN 'label' WHEN bc.category IS NOT NULL THEN 'model' ELSE 'none' END AS source,
       coalesce(a.n, 0) AS n_valid,
       coalesce(t.category, bc.category) IS NULL OR coalesce(t.priority, bp.priority) IS NULL OR coalesce(a.review, false) AS needs_review
FROM support_tickets t LEFT JOIN bc USING (ticket_id) LEFT JOIN bp USING (ticket_id) LEFT JOIN a USING (ticket_id)
""".replace("{validated}", _VALIDATED_SQL)

REPLY_ACCURACY_SQL = """
WITH j AS (
  SELECT v.variant, t.category AS label, v.category AS given FROM ({validated}) v JOIN support_tickets t USING (ticket_id)
  WHERE valid AND t.category IS NOT NULL),
k AS (SELECT variant, label AS category FROM j UNION SELECT variant, given FROM j),
n AS (SELECT k.variant, k.category, count(*) FILTER (label = k.category) AS n_true, count(*) FILTER (given = k.category) AS n_predicted,
             count(*) FILTER (label = k.category AND given = k.category) AS n_right, avg((label = given)::INT) AS accuracy
      FROM k JOIN j ON k.variant = j.variant GROUP BY ALL)
SELECT variant, category, n_true, n_predicted, n_right, n_right / nullif(n_predicted, 0) AS precision,
       n_right / nullif(n_true, 0) AS recall, 2 * n_right / (n_true + n_predicted) AS f1, accuracy FROM n
""".replace("{validated}", _VALIDATED_SQL)
