"""Rows that share a key: which one is current, how they followed each other, and how they differ."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    desc_nulls_last,
    lit,
    posexplode,
    struct,
    when,
)

from deedlake.functions.fingerprint import row_digest
from deedlake.functions.logic import present
from deedlake.functions.text import names_where
from deedlake.operators.ordered import (
    OrderedGroups,
    following,
    previous,
    running_sum,
    top_per_group,
)
from deedlake.operators.skew import lookup
from deedlake.workspace import materialize


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Each key's greatest row by `order`, in which null is lowest and NaN highest."""
    return top_per_group(rows, keys, [desc_nulls_last(name) for name in order], 1).drop(
        "rank"
    )


def version_periods(
    changes: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    is_delete: Column,
) -> DataFrame:
    """The changes that open a new version, with its `version` number, `valid_from` and `valid_to`.

    `order` starts with the time of a change. Only a change that alters the key's state has an effect: a
    repeat of the open version does not, and neither does a delete when none is open.
    """
    state = when(~is_delete, struct(*values))
    time = col(order[0])
    events = (
        OrderedGroups.of(materialize(changes.distinct(), "changes"), keys, order)
        .calculate(_before=previous(struct(state.alias("state"))))
        .where(~state.eqNullSafe(col("_before.state")))
        .calculate(
            version=running_sum((~is_delete).cast("int")), valid_to=following(time)
        )
    )
    opening = events.where(~is_delete).result().drop("_before")
    return opening.withColumns(
        {"version": col("version").cast("int"), "valid_from": time}
    )


def conflicts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The complete keys that have different rows, with the columns on which those disagree."""
    keyed = rows.where(present(*keys))
    # Few keys repeat at all. Finding them first keeps the other columns of the rest out of the shuffle.
    repeated = keyed.groupBy(*keys).count().where(col("count") > 1).drop("count")
    versions = (
        lookup(keyed, repeated, keys, "left_semi")
        .groupBy(*rows.columns)
        .agg(count("*").alias("_rows"))
    )

    def varies(name: str) -> Column:
        return (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)

    return (
        versions.groupBy(*keys)
        .agg(
            F.sum("_rows").alias("n_rows"),
            count("*").alias("n_versions"),
            names_where({name: varies(name) for name in _others(rows, keys)}).alias(
                "differing_columns"
            ),
        )
        .where(col("n_versions") > 1)
    )


def differences(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The complete keys whose rows were added, removed or changed between two versions of a table.

    Keys may repeat. `changed_columns` names the columns whose set of values differs, and is empty if the
    rows differ only in number. Rows are compared by digest, so only those of changed keys are shuffled whole.
    """
    both = old.withColumn("_is_new", lit(False)).unionByName(
        new.withColumn("_is_new", lit(True))
    )
    both = both.where(present(*keys))
    counts = [
        count_if(~col("_is_new")).alias("n_old"),
        count_if("_is_new").alias("n_new"),
    ]
    status = (
        when(col("n_old") == 0, "added")
        .when(col("n_new") == 0, "removed")
        .otherwise("changed")
    )
    differing = (
        both.groupBy(*keys, row_digest(_others(old, keys)))
        .agg(*counts)
        .groupBy(*keys)
        .agg(
            bool_or(col("n_old") != col("n_new")).alias("_differs"),
            F.sum("n_old").alias("n_old"),
            F.sum("n_new").alias("n_new"),
        )
        .where("_differs")
        .select(*keys, status.alias("status"), "n_old", "n_new")
    )
    differing = materialize(differing, "differences")
    changed = lookup(
        both,
        differing.where(col("status") == "changed").select(*keys),
        keys,
        "left_semi",
    )
    columns = _changed_columns(changed, keys, _others(old, keys))
    return differing.join(columns, list(keys), "left").fillna({"changed_columns": ""})


def _others(rows: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name for name in rows.columns if name not in keys]


def _changed_columns(
    both: DataFrame, keys: Sequence[str], names: Sequence[str]
) -> DataFrame:
    # `distinct` folds -0.0 into 0.0, after which equal values have equal text.
    cells = posexplode(array(*[col(name).cast("string") for name in names])).alias(
        "_place", "_value"
    )
    one_sided = (
        both.distinct()
        .select(*keys, "_is_new", cells)
        .groupBy(*keys, "_place", "_value")
        .agg((F.min("_is_new") == F.max("_is_new")).alias("_one_sided"))
        .where("_one_sided")
    )
    flagged = {
        name: bool_or(col("_place") == place) for place, name in enumerate(names)
    }
    return one_sided.groupBy(*keys).agg(names_where(flagged).alias("changed_columns"))
