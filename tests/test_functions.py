"""Column functions against plain-Python versions, over generated odd inputs."""

from decimal import ROUND_HALF_UP, Decimal

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.functions import exact_mean, rate_pct, title_case, trim_spaces

WORD = regex.compile(r"[\p{L}\p{Nd}]+")
ALPHABET = st.sampled_from(list("aBcÉéßöØñçŁłΩωЖж日本0123456789 -'.,\t\n_/&"))
FAST = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _title(text):
    return WORD.sub(lambda m: m.group(0)[:1].upper() + m.group(0)[1:].lower(), text)


@FAST
@given(st.lists(st.text(ALPHABET, max_size=30), min_size=1, max_size=40))
def test_title_case_matches_word_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(title_case(F.col("t"))).collect()]
    for text, value in zip(texts, got):
        assert value == _title(text), text


@FAST
@given(st.lists(st.text(ALPHABET, max_size=20), min_size=1, max_size=40))
def test_trim_removes_spaces_only(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(trim_spaces(F.col("t"))).collect()]
    assert got == [t.strip(" ") for t in texts]


@FAST
@given(
    st.lists(
        st.tuples(st.integers(min_value=0, max_value=10**12), st.integers(min_value=1, max_value=10**7)),
        min_size=1,
        max_size=40,
    )
)
def test_mean_and_rate_round_half_away_from_zero(spark, pairs):
    rows = [(Decimal(cents) / 100, n, min(n, cents % (n + 1))) for cents, n in pairs]
    df = spark.createDataFrame(rows, "total decimal(25,2), n long, part long")
    got = df.select(exact_mean(F.col("total"), F.col("n")), rate_pct(F.col("part"), F.col("n"))).collect()
    for (total, n, part), (mean, rate) in zip(rows, got):
        assert mean == (total / n).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert rate == (Decimal(100 * part) / n).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
