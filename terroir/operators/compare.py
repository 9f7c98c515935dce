"""What changes between two versions of a table, reading by reading."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_tables(old: DataFrame, new: DataFrame, columns: Sequence[str], key: str = "id") -> DataFrame:
    """Keys whose rows differ: added, removed or changed, and in which columns.

    Rows are compared over ``columns`` as a bag: their order does not matter,
    the number of copies does, and null equals null. ``n_old`` and ``n_new``
    count a key's rows, null being one key. ``changed_columns`` lists the
    columns in which a changed key's set of values differs; it is empty when
    only the number of copies does. Every row travels as one digest, and only
    rows of changed keys are compared column by column.
    """
    text = lambda *names: F.sha2(F.to_json(F.struct(*names), {"ignoreNullFields": "false"}), 256)
    both = old.select(*columns, F.lit(1).alias("__old")).unionByName(new.select(*columns, F.lit(0).alias("__old")))
    counted = both.groupBy(key, text(*columns).alias("__row")).agg(
        F.sum("__old").alias("n_old"), F.sum(1 - F.col("__old")).alias("n_new")
    )
    keys = counted.groupBy(key).agg(
        F.sum("n_old").alias("n_old"), F.sum("n_new").alias("n_new"),
        F.bool_or(F.col("n_old") != F.col("n_new")).alias("__differs"),
    ).where("__differs").drop("__differs")
    change = F.when(F.col("n_old") == 0, "added").when(F.col("n_new") == 0, "removed").otherwise("changed")
    keys = keys.withColumn("change", change)

    changed = keys.where("change = 'changed'").select(F.col(key).alias("__key"))
    values = F.explode(F.array(*[F.struct(F.lit(i).alias("at"), text(name).alias("value")) for i, name in enumerate(columns)]))
    cells = both.join(changed, F.col(key).eqNullSafe(F.col("__key")), "left_semi").select(key, "__old", values.alias("cell"))
    sides = cells.groupBy(key, "cell").agg(F.min("__old").alias("least"), F.max("__old").alias("most"))
    one_sided = sides.where("least = most").groupBy(F.col(key).alias("__key")).agg(
        F.array_sort(F.collect_set("cell.at")).alias("__at")  # at most one entry per column
    )
    names = F.transform(F.coalesce("__at", F.array().cast("array<int>")), lambda at: F.get(F.array(*map(F.lit, columns)), at))
    return keys.join(one_sided, F.col(key).eqNullSafe(F.col("__key")), "left").select(
        key, "change", "n_old", "n_new", names.alias("changed_columns")
    )
