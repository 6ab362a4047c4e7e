"""Row-wise cleaning operators: identifier repair, time and date parsing,
vocabulary standardisation and keyword reclassification.

Each operator is a ``DataFrame -> DataFrame`` transform made of built-in column
expressions, so a whole chain collapses into one projection inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import parsing, rules


def repaired_mrn(mrn: Column, patient_id: Column, width: int = rules.MRN_WIDTH) -> Column:
    """MRN with a trailing capital ``O`` typed for the last digit put right.

    Text without a capital ``O`` is kept as typed. Otherwise a final ``O`` is
    replaced by the last digit of the id, and the result is accepted only if it
    equals the id zero-padded to ``width``; anything else gives NULL.
    """
    padded = F.lpad(patient_id.cast("string"), width, "0")
    last_digit = F.substring(patient_id.cast("string"), -1, 1)
    fixed = F.when(
        mrn.endswith("O"),
        F.concat(F.left(mrn, F.length(mrn) - 1), last_digit),
    ).otherwise(mrn)
    return (
        F.when(mrn.isNull(), F.lit(None).cast("string"))
        .when(~mrn.contains("O"), mrn)
        .when(fixed == padded, padded)
    )


def repair_identifiers(df: DataFrame, col: str = "mrn_norm", id_col: str = "patient_id",
                       out: str = "mrn_v2", width: int = rules.MRN_WIDTH) -> DataFrame:
    """Add ``out``, the repaired medical record number, to every row."""
    return df.withColumn(out, repaired_mrn(F.col(col), F.col(id_col), width))


def parse_timestamps(df: DataFrame, cols: Sequence[str], strict: bool = False) -> DataFrame:
    """Replace each typed time column by its ``timestamp_ntz`` and add ``<col>_flag``."""
    # Stage the regex match in its own projection; the optimizer keeps a
    # non-trivial expression that is read several times computed only once.
    staged = df.withColumns({f"_{c}_prefix": parsing.time_prefix(F.col(c)) for c in cols})
    exprs = {}
    for c in cols:
        m = F.col(f"_{c}_prefix")
        parsed = parsing.parse_time(F.col(c), prefix=m)
        exprs[f"_{c}_parsed"] = parsed
    staged = staged.withColumns(exprs)
    out = {}
    for c in cols:
        parsed = F.col(f"_{c}_parsed")
        out[c] = parsed
        out[f"{c}_flag"] = parsing.time_flag(F.col(c), parsed, strict=strict,
                                             prefix=F.col(f"_{c}_prefix"))
    return staged.withColumns(out).drop(*[f"_{c}_{k}" for c in cols for k in ("prefix", "parsed")])


def parse_dates(df: DataFrame, cols: Mapping[str, str]) -> DataFrame:
    """For each ``raw -> clean`` pair add the parsed date and ``<clean>_flag``."""
    exprs = {}
    for raw, clean in cols.items():
        parsed = parsing.parse_date(F.col(raw))
        exprs[clean] = parsed
        exprs[f"{clean}_flag"] = parsing.date_flag(F.col(raw), parsed)
    return df.withColumns(exprs)


def _normalized(c: Column) -> Column:
    """Typed text with surrounding spaces removed (tabs kept) and lower-cased."""
    return F.lower(F.trim(c))


def canonical_value(c: Column, synonyms: Mapping[str, str]) -> Column:
    """The canonical value whose name or accepted variant equals the normalised text."""
    pairs: list[Column] = []
    for variant, canonical in synonyms.items():
        pairs += [F.lit(variant), F.lit(canonical)]
    return F.try_element_at(F.create_map(*pairs), _normalized(c))


def vocabulary_flag(c: Column, allowed: Iterable[str],
                    missing: Sequence[str] = ()) -> Column:
    """``missing`` if NULL or normalised into ``missing``; ``non-standard`` if not allowed."""
    t = _normalized(c)
    is_missing = c.isNull() | t.isin(*missing) if missing else c.isNull()
    return (
        F.when(is_missing, F.lit(rules.MISSING))
        .when(~t.isin(*allowed), F.lit(rules.NON_STANDARD))
    )


def category_synonyms(variants=rules.CATEGORY_VARIANTS) -> dict[str, str]:
    out: dict[str, str] = {}
    for canonical, variant in variants:
        out[canonical] = canonical
        out[variant] = canonical
    return out


def standardize_category(df: DataFrame, col: str = "category",
                         variants=rules.CATEGORY_VARIANTS) -> DataFrame:
    """Replace ``col`` by its canonical category and add ``<col>_flag``."""
    raw = F.col(col)
    allowed = [c for c, _ in variants]
    return df.withColumns({
        col: canonical_value(raw, category_synonyms(variants)),
        f"{col}_flag": vocabulary_flag(raw, allowed),
    })


def standardize_severity(df: DataFrame, col: str = "severity",
                         synonyms: Mapping[str, str] = rules.SEVERITY_SYNONYMS,
                         allowed: Sequence[str] = rules.SEVERITIES,
                         missing: Sequence[str] = rules.SEVERITY_MISSING) -> DataFrame:
    """Replace ``col`` by low/medium/high/critical (or NULL) and add ``<col>_flag``."""
    raw = F.col(col)
    return df.withColumns({
        col: canonical_value(raw, synonyms),
        f"{col}_flag": vocabulary_flag(raw, allowed, missing),
    })


def keyword_category(text: Column, rules_: Sequence[tuple[str, str]] = rules.KEYWORD_RULES) -> Column:
    """Label of the first phrase rule found in the lower-cased text, else NULL."""
    low = F.lower(text)
    out = None
    for phrase, label in rules_:
        out = (F.when if out is None else out.when)(low.contains(phrase), F.lit(label))
    return out


def classify_by_keywords(df: DataFrame, col: str = "description",
                         out: str = "category_reclassified",
                         rules_: Sequence[tuple[str, str]] = rules.KEYWORD_RULES) -> DataFrame:
    """Add ``out`` from the description's phrases; the typed category is left alone."""
    return df.withColumn(out, keyword_category(F.col(col), rules_))


def contains_phrase(text: Column, phrase: str = rules.NO_HARM_PHRASE) -> Column:
    """True when the text contains ``phrase`` in any letter case; false for NULL text."""
    return F.coalesce(F.lower(text).contains(phrase.lower()), F.lit(False))
