"""Quality rules: a table of thresholds compiled into one projection.

Everything is built from Spark's own functions, so the rules run inside the scan's
stage without Python and without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it as with was on by be this are at from or an not "
    "der die und das den von zu mit ist im für auf ein eine nicht "
    "de la le et les des un une est que dans pour du qui au par "
    "el los las en y del por con para se es"
).split()

#: (measure, least, most): a text outside any of these ranges is rejected.
THRESHOLDS = [
    ("mean_word_chars", 2.0, 20.0),
    ("symbols_per_word", None, 0.5),
    ("stop_word_share", 0.02, None),
    ("duplicate_line_share", None, 0.5),
]

#: The characters that end a word.
SPACE_CHARACTERS = " \t\n\v\f\r"
MIN_WORDS = 10
REPEAT_WORDS = 5
MAX_REPEAT_PERCENT = 20


def _let(value: str, name: str, body: str) -> str:
    """SQL that evaluates `value` once and uses it as `name` in `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _repeat_words() -> str:
    """Words inside windows of REPEAT_WORDS words that a text has twice or more.

    Equal windows lie side by side after sorting their hashes. The places of those are sorted again, and
    each covers the words up to the next place, a window's length at most.
    """
    n = REPEAT_WORDS
    repeated = (
        "transform(filter(s, (x, k) -> get(s, k - 1).g <=> x.g OR get(s, k + 1).g <=> x.g), x -> x.i)"
    )
    covered = f"aggregate(transform(p, (x, k) -> least({n}, coalesce(get(p, k + 1) - x, {n}))), 0L, (a, x) -> a + x)"
    places = _let("sort_array(transform(windows, (g, i) -> named_struct('g', g, 'i', i)))", "s", repeated)
    return f"CASE WHEN size(windows) = size(array_distinct(windows)) THEN 0L ELSE {_let(f'sort_array({places})', 'p', covered)} END"


def measure_text(docs: DataFrame) -> DataFrame:
    """(doc_id, counts and ratios) for every row of `docs` (doc_id, text); a null text has no words."""
    n = REPEAT_WORDS
    window = ", ".join(f"words[i + {k}]" for k in range(n))
    stop = ", ".join(f"'{w}'" for w in dict.fromkeys(STOP_WORDS))
    split = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).selectExpr(
        "doc_id",
        "text",
        r"filter(split(text, '[ \\t\\n\\x0B\\f\\r]+'), w -> w <> '') AS words",
        r"filter(split(text, '\\n'), x -> rlike(x, '[^ \\t\\n\\x0B\\f\\r]')) AS lines",
    )
    counted = split.selectExpr(
        "doc_id",
        "CAST(size(words) AS BIGINT) AS n_words",
        f"CAST(length(translate(text, '{SPACE_CHARACTERS}', '')) AS BIGINT) AS word_chars",
        "CAST(length(text) - length(translate(text, '#*$%&|<>', '')) AS BIGINT) AS n_symbols",
        "CAST(size(lines) AS BIGINT) AS n_lines",
        "CAST(size(lines) - size(array_distinct(lines)) AS BIGINT) AS n_dup_lines",
        f"CAST(size(filter(words, w -> lower(w) IN ({stop}))) AS BIGINT) AS n_stop_words",
        f"CASE WHEN size(words) < {n} THEN CAST(array() AS ARRAY<BIGINT>) "
        f"ELSE transform(sequence(0, size(words) - {n}), i -> xxhash64({window})) END AS windows",
    )
    return counted.selectExpr(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        f"{_repeat_words()} AS n_repeat_words",
        "word_chars / greatest(n_words, 1) AS mean_word_chars",
        "n_symbols / greatest(n_words, 1) AS symbols_per_word",
        "n_stop_words / greatest(n_words, 1) AS stop_word_share",
        "n_dup_lines / greatest(n_lines, 1) AS duplicate_line_share",
    )


def compile_thresholds(table: list[tuple[str, float | None, float | None]]) -> Column:
    """One boolean column: every measure lies in its range (ends included; None is open)."""
    verdict = F.lit(True)
    for measure, least, most in table:
        if least is not None:
            verdict &= F.col(measure) >= least
        if most is not None:
            verdict &= F.col(measure) <= most
    return verdict


def judge_quality(docs: DataFrame, thresholds: list[tuple[str, float | None, float | None]] | None = None) -> DataFrame:
    """Measures and verdict of every row of `docs` (doc_id, text).

    `base_failed` marks texts that are too short or repeat themselves; they are never kept. The others are
    kept if they pass the table of thresholds. A null or empty text has no words and so fails; rows that
    repeat an id are judged one by one.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    measured = measure_text(docs).withColumn("base_failed", failed)
    return measured.withColumn("kept", ~F.col("base_failed") & compile_thresholds(thresholds or THRESHOLDS))
