"""Encoders for categorical columns. They are fitted on training data only and can then transform any DataFrame."""

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.columns import to_column_exprs, quoted, text_sql
from txnrisk.functions.literals import collection_literal, records_to_df
from txnrisk.operators.ordered import with_running_aggregates
from txnrisk.operators.skew import lookup_join
from txnrisk.schema import MISSING_KEY, ROW_KEYS, DataError
from txnrisk.sources.scratch import stage

# Per-column limits for inlining categories in the query plan and for broadcasting them.
MAX_INLINE_CATEGORIES = 64
MAX_BROADCAST_BYTES = 8 * 2**20
BYTES_PER_CATEGORY = 48


def _count_categories(
    df: DataFrame, columns: Sequence[str], category_sql: Callable = text_sql
) -> DataFrame:
    """Return (``column_name``, ``category``, ``n_rows``) for all columns, using a single aggregation."""
    dtypes = dict(df.dtypes)
    elements_sql = ", ".join(category_sql(name, dtypes.get(name)) for name in columns)
    return (
        df.selectExpr(
            f"posexplode(cast(array({elements_sql}) as array<string>)) as (i, category)"
        )
        .groupBy("i", "category")
        .agg(F.count("*").alias("n_rows"))
        .select(
            collection_literal(list(columns), "array<string>")[F.col("i")].alias(
                "column_name"
            ),
            "category",
            "n_rows",
        )
    )


class CategoryLookup:
    """Maps categories to numeric values using a lookup table of (``column_name``, ``category``, value).

    The table stays distributed because card and device cardinality grows with the data. Depending on their size,
    each column's entries are inlined, broadcast, or joined with salting on the hot keys.
    """

    def __init__(self, lookup_df: DataFrame, value: str):
        self._table = lookup_df.select(
            "column_name", "category", F.col(value).alias("value")
        )
        self._type = lookup_df.schema[value].dataType.simpleString()
        estimated_bytes = F.sum(F.octet_length("category") + BYTES_PER_CATEGORY)
        column_stats = (
            lookup_df.groupBy("column_name")
            .agg(F.count("*"), estimated_bytes)
            .collect()
        )
        self._joined_bytes = {
            name: n_bytes
            for name, count, n_bytes in column_stats
            if count > MAX_INLINE_CATEGORIES
        }
        self._inlined = {
            name: {}
            for name, count, _ in column_stats
            if count <= MAX_INLINE_CATEGORIES
        }
        entries = self._table.filter(
            F.col("column_name").isin(list(self._inlined))
        ).collect()
        # Spark map lookups are linear scans, so put the most frequent categories first.
        for name, category, encoded_value in sorted(
            entries, key=lambda entry: -entry.value
        ):
            self._inlined[name][category] = encoded_value

    def apply(
        self,
        df: DataFrame,
        categories: Mapping[str, Column],
        output: str,
        default_sql: str = "null",
        source: DataFrame | None = None,
    ) -> DataFrame:
        """Add the array column ``output`` with the value for each of ``categories``, or ``default_sql`` if unmatched.

        Columns too large to broadcast need a second scan. Pass ``source`` if it provides the keys and categories more cheaply.
        """
        bytes_by_col = {
            name: self._joined_bytes[name]
            for name in categories
            if name in self._joined_bytes
        }
        large_cols = [
            name
            for name, n_bytes in bytes_by_col.items()
            if n_bytes > MAX_BROADCAST_BYTES
        ]
        broadcast_cols = [name for name in bytes_by_col if name not in large_cols]
        inlined_cols = [name for name in categories if name not in bytes_by_col]
        value_exprs = {name: f"_inlined[{i}]" for i, name in enumerate(inlined_cols)}
        value_exprs |= {
            name: f"_number_{i}"
            for i, name in enumerate([*large_cols, *broadcast_cols])
        }

        # Pack the inlined columns into one array first to keep rows narrow in the joins. After a join, codegen
        # would put all their lookups in a single method, which is too large for the JVM to compile.
        maps = {
            name: collection_literal(
                self._inlined.get(name, {}), f"map<string, {self._type}>"
            )
            for name in inlined_cols
        }
        encoded_df = df.select(
            "*",
            F.array(*(maps[name][categories[name]] for name in inlined_cols)).alias(
                "_inlined"
            ),
            *(
                categories[name].alias(f"_category_{i}")
                for i, name in enumerate(broadcast_cols)
            ),
        )
        encoded_df = self._with_large(
            encoded_df,
            df if source is None else source,
            {name: categories[name] for name in large_cols},
        )
        for i, name in enumerate(broadcast_cols):
            lookup_df = self._table.filter(F.col("column_name") == name).drop(
                "column_name"
            )
            encoded_df = encoded_df.join(
                F.broadcast(lookup_df.toDF(f"_category_{i}", value_exprs[name])),
                f"_category_{i}",
                "left",
            )
        elements_sql = ", ".join(
            f"coalesce({value_exprs[name]}, {default_sql})" for name in categories
        )
        array_sql = f"cast(array({elements_sql}) as array<{self._type}>)"
        return encoded_df.selectExpr(
            *map(quoted, df.columns), f"{array_sql} as {output}"
        )

    def _with_large(
        self, df: DataFrame, source: DataFrame, categories: Mapping[str, Column]
    ) -> DataFrame:
        """Add ``_number_<i>`` for columns whose lookup entries are too large to broadcast.

        All columns are looked up together in long format (key, column, category), so the wide rows are shuffled
        only once, on the join key. Rows that share a key must have the same categories.
        """
        if not categories:
            return df
        join_key = next(
            (name for name in reversed(ROW_KEYS) if name in df.columns), None
        )
        if join_key is None:
            raise DataError(
                f"rows with this many categories need one of the columns {ROW_KEYS}"
            )
        category_map = F.create_map(
            *(
                expr
                for name, category in categories.items()
                for expr in (F.lit(name), category)
            )
        )
        unpivoted_df = stage(
            source.select(
                join_key, F.explode(category_map).alias("column_name", "category")
            )
        )
        lookup_df = self._table.filter(F.col("column_name").isin(list(categories)))
        matched_df = lookup_join(
            unpivoted_df,
            lookup_df,
            ["column_name", "category"],
            "inner",
            salt_by=[join_key],
        )
        pivot_exprs = (
            F.max(F.when(F.col("column_name") == name, F.col("value"))).alias(
                f"_number_{i}"
            )
            for i, name in enumerate(categories)
        )
        return df.join(matched_df.groupBy(join_key).agg(*pivot_exprs), join_key, "left")


class FrequencyEncoder:
    """Encodes each category as its relative frequency in the training data. Missing values form their own category."""

    def __init__(
        self,
        frequencies_df: DataFrame,
        columns: Sequence[str],
        unseen_value: float = 0.0,
    ):
        self.table = frequencies_df
        self.columns = list(columns)
        self.unseen_value = unseen_value

    @staticmethod
    def category_sql(name: str, dtype: str | None) -> str:
        """Return the SQL expression for a column's category. Strings equal to ``MISSING_KEY`` count as missing."""
        return f"coalesce({text_sql(name, dtype)}, '{MISSING_KEY}')"

    @classmethod
    def frequencies(cls, train_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return (``column_name``, ``category``, ``n_rows``, ``frequency``). Raises ``DataError`` on empty input."""
        n_rows = train_df.count()
        if not n_rows:
            raise DataError("cannot learn frequencies from no rows")
        counts_df = _count_categories(train_df, columns, cls.category_sql)
        return counts_df.withColumn("frequency", F.col("n_rows") / n_rows)

    @classmethod
    def fit(
        cls, train_df: DataFrame, columns: Sequence[str], unseen_value: float = 0.0
    ) -> "FrequencyEncoder":
        return cls(stage(cls.frequencies(train_df, columns)), columns, unseen_value)

    @property
    def output_names(self) -> list[str]:
        return [f"{name}_freq" for name in self.columns]

    @cached_property
    def _lookup(self) -> CategoryLookup:
        return CategoryLookup(self.table, "frequency")

    def with_array(self, df: DataFrame, source: DataFrame | None = None) -> DataFrame:
        """Add ``frequencies``, an array with one element per column. Columns not in ``df`` are treated as all null."""
        dtypes = dict(df.dtypes)
        category_exprs = {
            name: self.category_sql(name, dtypes.get(name)) for name in self.columns
        }
        return self._lookup.apply(
            df,
            to_column_exprs(category_exprs),
            "frequencies",
            f"{self.unseen_value}d",
            source,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_freq`` for every encoded column."""
        output_exprs = (
            f"frequencies[{i}] as {quoted(name)}"
            for i, name in enumerate(self.output_names)
        )
        return self.with_array(df).selectExpr("* except (frequencies)", *output_exprs)


class OneHotEncoder:
    """Assigns a slot (vector index) to each frequent category of each column, after imputing nulls with the mode.

    A column's rare categories share one extra slot, also used for unseen categories. ``slots`` lists (``slot``,
    ``column_name``, ``category``), with a null category for a shared slot. ``layout`` has one row per
    column: its ``fill_value``, ``shared_slot`` and ``n_slots``.
    """

    LAYOUT_SCHEMA = "column_name string, fill_value string, first_slot int, shared_slot int, n_slots int"

    def __init__(self, slots: DataFrame, layout: DataFrame):
        self.slots = slots
        self.layout = layout
        self._columns = sorted(layout.collect(), key=lambda column: column.first_slot)
        self._lookup = CategoryLookup(slots.dropna(subset="category"), "slot")
        self.n_slots = sum(column.n_slots for column in self._columns)

    @classmethod
    def fit(
        cls, train_df: DataFrame, columns: Sequence[str], min_rows: int = 50
    ) -> "OneHotEncoder":
        counts_df = stage(_count_categories(train_df, columns))
        # Imputed nulls count towards the mode, which can bring it up to min_rows.
        stats_df = counts_df.groupBy("column_name").agg(
            F.expr(
                "min(if(category is null, null, struct(-n_rows, category))).category as mode"
            ),
            F.expr(
                "max(if(category is null, 0, n_rows)) + sum(if(category is null, n_rows, 0)) as n_mode"
            ),
            F.expr("count(category) as n_levels"),
            F.expr(
                f"count_if(category is not null and n_rows >= {min_rows}) as n_common"
            ),
        )
        layout, frequent_modes, n_slots = [], {}, 0
        for stats in sorted(
            stats_df.filter("n_levels > 0").collect(),
            key=lambda row: columns.index(row.column_name),
        ):
            if stats.n_mode >= min_rows:
                frequent_modes[stats.column_name] = stats.mode
            n_frequent = max(stats.n_common, int(stats.n_mode >= min_rows))
            has_rare = n_frequent < stats.n_levels
            layout.append(
                {
                    "column_name": stats.column_name,
                    "fill_value": stats.mode,
                    "first_slot": n_slots,
                    "shared_slot": n_slots + n_frequent if has_rare else None,
                    "n_slots": n_frequent + has_rare,
                }
            )
            n_slots += n_frequent + has_rare

        def lookup_by_column(values, dtype):
            return collection_literal(values, f"map<string, {dtype}>")[
                F.col("column_name")
            ]

        frequent_df = counts_df.dropna(subset="category").filter(
            (F.col("n_rows") >= min_rows)
            | (F.col("category") == lookup_by_column(frequent_modes, "string"))
        )
        first_slot = lookup_by_column(
            {column["column_name"]: column["first_slot"] for column in layout}, "int"
        )
        frequent_slots_df = with_running_aggregates(
            frequent_df,
            ["column_name"],
            ["category"],
            sums={"place": "1"},
            inclusive=False,
        ).select(
            (first_slot + F.col("place")).cast("int").alias("slot"),
            "column_name",
            "category",
        )
        layout = records_to_df(train_df.sparkSession, layout, cls.LAYOUT_SCHEMA)
        shared_slots_df = layout.selectExpr(
            "shared_slot as slot", "column_name"
        ).dropna()
        return cls(
            stage(
                frequent_slots_df.unionByName(shared_slots_df, allowMissingColumns=True)
            ),
            layout,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``hot_slots``: the active slot indices, in ascending order."""
        dtypes = dict(df.dtypes)
        imputed_cols = {
            name: F.coalesce(
                F.expr(text_sql(name, dtypes.get(name))), F.lit(fill_value)
            )
            for name, fill_value, *_ in self._columns
        }
        shared_slots = collection_literal(
            [column.shared_slot for column in self._columns], "array<int>"
        )
        slots = F.zip_with(
            "hot_slots",
            shared_slots,
            lambda slot, shared_slot: F.coalesce(slot, shared_slot),
        )
        return self._lookup.apply(df, imputed_cols, "hot_slots").withColumn(
            "hot_slots", F.array_compact(slots)
        )
