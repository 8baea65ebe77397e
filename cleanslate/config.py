"""Rules, thresholds and word lists of the quality engine.

Every value that decides a type, an issue, a score or a repair lives here, in one frozen
object, so a team can tune the engine without touching the jobs.  The defaults are the
behaviour users of the profiler expect.
"""

from __future__ import annotations

from dataclasses import dataclass, field


# Cell texts that delimited and workbook readers turn into nulls (case-sensitive, untrimmed).
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Lower-cased, untrimmed words that make a column boolean.
BOOLEAN_WORDS = ("true", "false", "0", "1", "yes", "no")

# Lower-cased gender spellings; more than one of them in a sample is a format variation.
GENDER_WORDS = ("male", "female", "m", "f", "man", "woman")

# Substrings of a lower-cased column name that mean its values should never be negative.
POSITIVE_NAME_PARTS = (
    "age", "price", "salary", "cost", "count", "amount", "qty", "quantity", "revenue",
    "weight", "height", "score",
)

# Date formats tried on a text column's head sample, in priority order.  Each entry is the
# reported name and the Spark datetime patterns that parse it (any one may match a value).
DATE_FORMATS = (
    ("yyyy-MM-dd", ("yyyy-MM-dd",)),
    ("yyyy-MM-dd HH:mm:ss", ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss")),
    ("yyyy/MM/dd", ("yyyy/MM/dd",)),
    ("M/d/yyyy", ("M/d/yyyy",)),
    ("d/M/yyyy", ("d/M/yyyy",)),
    ("d-MMM-yyyy", ("d-MMM-yyyy",)),
    ("MMM d, yyyy", ("MMM d, yyyy",)),
)

# Labels of the three format variations, in report order.
GENDER_LABEL = "gender format (M/Male/male)"
CASE_LABEL = 'case inconsistency (e.g. "yes" vs "Yes")'
WHITESPACE_LABEL = "leading/trailing whitespace"

# Issue types in rule order; the position decides the order of issues within a column.
ISSUE_TYPES = (
    "Missing Values", "Empty Column", "Constant Column", "Outliers", "Mixed Data Types",
    "Inconsistent Format", "Negative Values", "High Cardinality",
)

# Grade labels with the lowest rounded overall score that earns each.
GRADES = (("Excellent", 92.0), ("Good", 78.0), ("Fair", 55.0), ("Poor", 35.0))
LOWEST_GRADE = "Critical"

# Extension (lower-cased, with the dot) to reader label.
EXTENSION_FORMATS = (
    (".csv", "CSV"), (".tsv", "TSV"), (".xlsx", "Excel"), (".xlsm", "Excel"),
    (".xls", "Excel (Legacy)"), (".json", "JSON"), (".parquet", "Parquet"), (".ods", "ODS"),
)


@dataclass(frozen=True)
class QualityConfig:
    """Tunable rules of profiling, scoring, advice and cleaning."""

    numeric_share: float = 0.9          # above: numeric
    mixed_share: float = 0.1            # above this and below numeric_share: mixed
    categorical_ratio: float = 0.3      # distinct / non-null below this: categorical
    date_sample: int = 50               # head values that must all be dates
    variation_sample: int = 500         # head values checked for format variations
    outlier_min_values: int = 11        # parsed values needed for the IQR check
    iqr_factor: float = 1.5
    outlier_high_at: int = 10           # this many outliers or more: high severity
    missing_high_above: float = 30.0
    missing_medium_above: float = 10.0
    id_min_rows: int = 11               # rows needed before a unique text column is flagged
    completeness_weight: float = 5.0
    uniqueness_weight: float = 4.0
    mixed_weight: float = 60.0
    empty_weight: float = 40.0
    inconsistency_weight: float = 80.0
    accuracy_weight: float = 8.0
    dimension_weights: tuple = (0.30, 0.20, 0.20, 0.15, 0.15)
    bottleneck_weight: float = 0.15
    missing_advice_below: float = 80.0
    great_quality_at: float = 90.0
    max_suggestions: int = 6
    title_case_max_distinct: int = 19
    title_case: bool = True
    top_issue_columns: int = 15
    digest_columns: int = 5
    boolean_words: tuple = BOOLEAN_WORDS
    gender_words: tuple = GENDER_WORDS
    positive_name_parts: tuple = POSITIVE_NAME_PARTS
    date_formats: tuple = DATE_FORMATS
    null_tokens: tuple = NULL_TOKENS
    extra: dict = field(default_factory=dict)


DEFAULT = QualityConfig()
