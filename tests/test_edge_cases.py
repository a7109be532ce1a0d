"""Small made-up inputs at the edges of the text, file and reply rules."""

from pyspark.sql import functions as F

from textweave.functions.clean import email_domain
from textweave.functions.text import strip_accents
from textweave.plans.replies import validate
from textweave.sources.files import encoding_label


def one(spark, value, expression):
    return spark.range(1).select(F.lit(value).alias("x")).select(expression).first()[0]


def test_final_line_control_byte_is_not_ascii(spark):
    assert one(spark, bytearray(b"abc\x85"), encoding_label("x")) == "latin-1"
    assert one(spark, bytearray(b"abc\n"), encoding_label("x")) == "ascii"


def test_accents_beyond_latin(spark):
    assert one(spark, "ガ revisión", strip_accents("x")) == "カ revision"


def test_domain_of_an_address_with_tabs(spark):
    assert one(spark, "\tAnn@Example.org\t\n", email_domain("x")) == "example.org"


def test_reply_with_text_after_its_object(spark):
    good = '{"mensaje": "m", "categoria": "billing", "prioridad": "alta", "requiere_revision_humana": true, "justificacion": "j"}'
    texts = [good, f" \n{good}\n", f"{good} and more", f"{good} {good}", f"{good}, {good}", "", None]
    rows = spark.createDataFrame([(i, 1, "zero_shot", t) for i, t in enumerate(texts)], "reply_id long, ticket_id long, variant string, reply_text string")
    got = {r[0]: r for r in validate(rows).collect()}
    valid = [i for i in got if any(v is True for v in got[i])]
    assert sorted(valid) == [0, 1]
