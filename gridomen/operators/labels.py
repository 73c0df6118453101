"""Build training labels from manually recorded outage entries.

Outages with an external cause, such as theft, have no precursor meter events, so they supply the
negative examples. Faults that develop gradually supply the positive ones.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lag, struct, when

from gridomen.functions.text import clean_name
from gridomen.functions.times import to_utc_date
from gridomen.settings import LabelRules

# The training targets and the cause classes, as stored with labels and printed in reports.
OUTAGE_EXPECTED = "Outage Expected"
OUTAGE_NOT_EXPECTED = "Outage Not Expected"
RANDOM = "Random"
UNKNOWN = "Unknown"
PREDICTABLE = "Predictable"
UNPREDICTABLE = "Random_UnPredictable"

CAUSE_LISTS = ("predictable", "random", "unknown", "synthetic_good")
OUTAGE_DAY_KEYS = ["substation", "outage_date"]
ENTRY_COLUMNS = [
    "src_index",
    "src_seq",
    "cause",
    "cause_class",
    "target",
    "on_mv",
    "on_lv",
]
LABEL_SCHEMA = (
    "substation string, outage_date date, cause string, cause_class string, target string, "
    "on_mv boolean, on_lv boolean, lv string, mv string"
)


def build_cause_flags(cause_lists: DataFrame) -> DataFrame:
    """Return one row per listed cause, with an ``in_<list>`` flag for each of the four lists."""
    entries = cause_lists.filter(
        col("cause").isNotNull() & col("list_name").isin(*CAUSE_LISTS)
    )
    flags = [
        expr(f"bool_or(list_name = '{name}') AS in_{name}") for name in CAUSE_LISTS
    ]
    return entries.groupBy("cause").agg(*flags)


def classify_entries(
    outages: DataFrame, cause_lists: DataFrame, rules: LabelRules
) -> DataFrame:
    """Return the entries in the label period with a cleaned name, date, cause class and target.

    A null cause is classified as unknown. An unlisted cause is treated as a real fault.
    """
    cause = col("cause")
    is_unknown = cause.isNull() | col("in_unknown")
    cause_class = (
        when(expr("in_predictable OR in_synthetic_good"), PREDICTABLE)
        .when(col("in_random"), UNPREDICTABLE)
        .when(is_unknown, UNKNOWN)
        .otherwise(cause)
    )
    target = (
        when(col("in_synthetic_good"), OUTAGE_NOT_EXPECTED)
        .when(col("in_random"), RANDOM)
        .when(is_unknown, UNKNOWN)
        .when(cause.isin(OUTAGE_NOT_EXPECTED, RANDOM, UNKNOWN), cause)
        .otherwise(OUTAGE_EXPECTED)
    )
    in_period = (col("outage_ts") > rules.after) & (col("outage_ts") < rules.before)
    return (
        outages.filter(in_period)
        .join(build_cause_flags(cause_lists), "cause", "left")
        .withColumns(
            {
                "substation": clean_name("substation"),
                "outage_date": to_utc_date("outage_ts"),
                "in_unknown": is_unknown,
                "cause_class": cause_class,
                "target": target,
            }
        )
    )


def is_trainable() -> Column:
    """Return whether an entry's target is one of the two training classes."""
    return col("target").isin(OUTAGE_EXPECTED, OUTAGE_NOT_EXPECTED)


def is_positive() -> Column:
    """Return whether a row's target is the positive class, whose probability the models predict."""
    return col("target") == OUTAGE_EXPECTED


def match_levels(outages: DataFrame, substations: DataFrame) -> DataFrame:
    """Flag entries that match a known LV (``on_lv``) or MV (``on_mv``), and add a ``status``."""
    levels = substations.select("substation", "on_lv", "on_mv")
    status = expr("if(on_lv, if(on_mv, 'both', 'lv'), if(on_mv, 'mv', 'none'))")
    matched = outages.join(levels, "substation", "left").fillna(
        False, ["on_lv", "on_mv"]
    )
    return matched.withColumn("status", status)


def is_usable() -> Column:
    """Return whether an entry is trainable and matches a substation on exactly one level."""
    return is_trainable() & (col("on_lv") != col("on_mv"))


def deduplicate_outage_days(entries: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Deduplicate by substation and day, keeping the first entry in source order."""
    first_entry = F.min(struct(*ENTRY_COLUMNS)).alias("first")
    outage_days = entries.groupBy(*OUTAGE_DAY_KEYS).agg(first_entry, *extra_aggs)
    return outage_days.select(
        *OUTAGE_DAY_KEYS, "first.*", *outage_days.columns[len(OUTAGE_DAY_KEYS) + 1 :]
    )


def with_recurrence_flags(outage_days: DataFrame, rules: LabelRules) -> DataFrame:
    """Add the ``gap`` in days since the substation's previous outage and a ``recurring`` flag.

    The logs before a recurrence are contaminated by the earlier outage, making it a poor training
    example. Each window partition has at most one row per day of the label period, regardless of
    how many entries the substation has.
    """
    previous_date = lag("outage_date").over(
        Window.partitionBy("substation").orderBy("outage_date")
    )
    gaps = outage_days.withColumn("gap", datediff("outage_date", previous_date))
    return gaps.withColumn("recurring", expr(f"(gap < {rules.min_gap_days}) IS TRUE"))


def select_labels(flagged_days: DataFrame) -> DataFrame:
    """Drop recurring outage days and select the columns of ``LABEL_SCHEMA``."""
    return flagged_days.filter("NOT recurring").selectExpr(
        *OUTAGE_DAY_KEYS,
        "cause",
        "cause_class",
        "target",
        "on_mv",
        "on_lv",
        "if(on_lv, substation, NULL) AS lv",
        "if(on_mv, substation, NULL) AS mv",
    )


def build_labels(matched: DataFrame, rules: LabelRules) -> DataFrame:
    """Build one label per substation and day from the usable entries, excluding recurrences."""
    return select_labels(
        with_recurrence_flags(
            deduplicate_outage_days(matched.filter(is_usable())), rules
        )
    )


def get_labelled_devices(labels: DataFrame, level: str) -> DataFrame:
    """Return the distinct labelled substations on a level, in a column named after the level."""
    return labels.filter(f"on_{level}").select(level).distinct()


def get_pre_outage_days(
    outages: DataFrame, level: str, *extra_columns: str
) -> DataFrame:
    """Return dev_name, eval_date and ``extra_columns`` for the day before each outage on a level.

    The outage day itself contains events caused by the outage, which would leak the target.
    """
    return outages.filter(f"on_{level}").selectExpr(
        "substation AS dev_name",
        "date_sub(outage_date, 1) AS eval_date",
        *extra_columns,
    )
