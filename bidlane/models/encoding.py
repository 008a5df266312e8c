"""Encode columns as feature vectors, with scales and categories fitted on the training data only."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    concat,
    get,
    least,
    lit,
    posexplode,
    raise_error,
    when,
)
from pyspark.sql.types import ArrayType

from bidlane.functions.columns import constant_array, without_codegen
from bidlane.operators.joins import skew_safe_join
from bidlane.operators.statistics import value_counts
from bidlane.operators.windows import row_count, with_group_windows
from bidlane.sources.folders import Folder
from bidlane.sources.scratch import materialize

FEATURES = "features"
MISSING_CATEGORY = "(missing)"
MAX_SLOTS = 30

# Number of top-ranked values per column to look up in a literal array. The rest need a join.
_NUM_TOP_VALUES = 64


@dataclass(frozen=True)
class Features:
    """A model's input columns, grouped by encoding and listed in feature vector order.

    `plain` columns pass through unchanged, and `scaled` columns are divided by their maximum absolute training value.
    `ordinal` columns become their rank among the training values, and `one_hot` columns a block of at most `max_slots`
    indicators.
    """

    plain: tuple[str, ...] = ()
    scaled: tuple[str, ...] = ()
    ordinal: tuple[str, ...] = ()
    one_hot: tuple[str, ...] = ()
    max_slots: int = MAX_SLOTS

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.plain, *self.scaled, *self.ordinal, *self.one_hot)

    def only(self, columns: Collection[str]) -> "Features":
        groups = (self.plain, self.scaled, self.ordinal, self.one_hot)
        return Features(
            *(tuple(name for name in group if name in columns) for group in groups),
            self.max_slots,
        )

    def unscaled(self) -> "Features":
        """Treat scaled and ordinal columns as plain. Both encodings preserve order, so trees gain nothing from them."""
        return replace(
            self,
            plain=(*self.plain, *self.scaled, *self.ordinal),
            scaled=(),
            ordinal=(),
        )


@dataclass(frozen=True)
class Encoding:
    """Fitted `Features`: the divisor of each scaled column, and the ranks of the ordinal and one-hot training values.

    Ordinal values are ranked in ascending order, and one-hot categories by descending frequency. `ordinals` and
    `vocabularies` hold only each column's top-ranked values, as strings. The `categories` lookup table holds every
    value. It is joined for the high-cardinality `overflowing` columns, unless `join_category_lookups` has already
    joined it under the index `looked_up_as`.
    """

    plain: list[str]
    scales: dict[str, float]
    ordinals: dict[str, list[str]]
    vocabularies: dict[str, list[str]]
    max_slots: int
    overflowing: list[str]
    categories: DataFrame | None
    looked_up_as: int | None = None

    @classmethod
    def fit(cls, train: DataFrame, features: Features) -> "Encoding":
        scales = _fit_scales(train, features.scaled) if features.scaled else {}
        if not features.ordinal and not features.one_hot:
            return cls(
                list(features.plain), scales, {}, {}, features.max_slots, [], None
            )

        categorical_columns = (*features.ordinal, *features.one_hot)
        sort_key = when(
            F.col("column_name").isin(*features.ordinal),
            F.col("value").try_cast("double"),
        )
        counts = _count_training_values(train, features).dropna()
        counts = materialize(
            counts.withColumn("order", sort_key.otherwise(-F.col("row_count")))
        )
        top_n = max(_NUM_TOP_VALUES, features.max_slots)
        row_number = F.row_number().over(
            Window.partitionBy("column_name").orderBy("order", "value")
        )
        numbered = counts.select(row_number.alias("place"), "column_name", "value")
        top_rows = sorted(numbered.filter(F.col("place") <= top_n + 1).collect())
        top_values = {
            name: [row.value for row in top_rows if row.column_name == name]
            for name in categorical_columns
        }
        overflowing = [
            name for name, values in top_values.items() if len(values) > top_n
        ]

        if set(overflowing) & set(features.ordinal):
            ranked = with_group_windows(
                counts,
                ["column_name"],
                ["order", "value"],
                preceding={"rank": row_count()},
            )
            categories = materialize(ranked)
        else:
            # Infrequent one-hot categories share a slot, so their exact ranks do not matter.
            categories = counts.withColumn("rank", lit(top_n))
        vocabs = (
            {name: top_values[name][:top_n] for name in names}
            for names in (features.ordinal, features.one_hot)
        )
        return cls(
            list(features.plain),
            scales,
            *vocabs,
            features.max_slots,
            overflowing,
            categories,
        )

    def save(self, folder: Folder) -> None:
        if self.categories is not None:
            self.categories.write.parquet(folder.path_of("categories"))
        folder.create_json(
            "encoding.json", vars(self) | {"categories": None, "looked_up_as": None}
        )

    @classmethod
    def load(cls, folder: Folder) -> "Encoding":
        categories = (
            folder.spark.read.parquet(folder.path_of("categories"))
            if folder.has("categories")
            else None
        )
        return cls(**folder.read_json("encoding.json") | {"categories": categories})

    @property
    def position_columns(self) -> list[str]:
        """The source column for each index of the feature vector."""
        blocks = [
            name for name in self.vocabularies for _ in range(self._block_width(name))
        ]
        return [*self.plain, *self.scales, *self.ordinals, *blocks]

    @property
    def lookup_columns(self) -> list[str]:
        """The columns that `join_category_lookups` adds for this encoding."""
        return list(map(self._lookup_column, self.overflowing))

    def slots(self) -> DataFrame:
        """Return `feature`, `category`, `line_count` and `slot` per one-hot category. Rare ones share the last slot."""
        feature = F.col("column_name")
        value = F.col("value")
        last_slot = lit(self.max_slots - 1)
        ranks = (
            when(feature == name, _top_value_rank(values, value))
            for name, values in self.vocabularies.items()
        )
        one_hot_df = self.categories.filter(feature.isin(*self.vocabularies))
        slots_df = one_hot_df.select(
            feature, value, "row_count", least(*ranks, last_slot).cast("int")
        )
        return slots_df.toDF("feature", "category", "line_count", "slot")

    def scaled(self, name: str) -> Column:
        """Divide the column by its scale. Values outside the training range are not clipped."""
        return F.col(name) / self.scales[name]

    def with_hot_positions(self, df: DataFrame, name: str) -> DataFrame:
        """Add the vector indices of the active one-hot features, ascending. Unseen categories contribute no index."""
        return self._with_columns(df, {name: self._hot_positions()})

    def transform(self, df: DataFrame, fail_on_unseen: bool = False) -> DataFrame:
        """Add the `features` vector to a batch or a stream. An unseen ordinal is -1, unless `fail_on_unseen` is set."""
        numeric_count = len(self.plain) + len(self.scales) + len(self.ordinals)
        parts = {"_numbers": array_to_vector(self._numbers(fail_on_unseen))}
        if self._blocks:
            parts["_ones"] = self._hot_positions().cast("array<string>")
        df = self._with_columns(df, parts).withMetadata(
            "_numbers", {"ml_attr": {"num_attrs": numeric_count}}
        )
        if not self._blocks:
            return df.withColumnRenamed("_numbers", FEATURES)

        indices = [
            str(index) for index in range(numeric_count, len(self.position_columns))
        ]
        vectorizer = CountVectorizerModel.from_vocabulary(
            indices, inputCol="_ones", outputCol="_blocks"
        )
        assembler = VectorAssembler(
            inputCols=["_numbers", "_blocks"], outputCol=FEATURES
        )
        return assembler.transform(vectorizer.transform(df)).drop(
            "_numbers", "_ones", "_blocks"
        )

    def as_arrays(self, df: DataFrame, kind: str = "double") -> DataFrame:
        """Like `transform`, but `features` is an array with element type `kind`. A later cast would box every value."""
        plain = array(*(F.col(name).cast("double").cast(kind) for name in self.plain))
        parts = [
            (
                self._numbers(kind=kind)
                if self.scales or self.ordinals or self._blocks
                else plain
            )
        ]
        for name in self._blocks:
            width = self._block_width(name)
            indicators = [
                [float(i == slot) for i in range(width)] for slot in range(-1, width)
            ]
            parts.append(
                constant_array(indicators, f"array<{kind}>")[self._slot(name) + 1]
            )
        return self._with_columns(
            df, {FEATURES: concat(*parts) if self._blocks else parts[0]}
        )

    def with_positions(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Add a temporary column per feature. Return the DataFrame and a SQL expression for each vector element."""
        numeric_cols = {
            f"_number_{i}": col for i, col in enumerate(self._number_columns())
        }
        blocks = {f"_slot_{i}": name for i, name in enumerate(self._blocks)}
        one_hot = (
            f"double({col} = {slot})"
            for col, name in blocks.items()
            for slot in range(self._block_width(name))
        )
        slot_cols = {col: self._slot(name) for col, name in blocks.items()}
        return self._with_columns(df, numeric_cols | slot_cols), [
            *numeric_cols,
            *one_hot,
        ]

    def with_linear_score(
        self, df: DataFrame, name: str, weights: Sequence[float], intercept: float
    ) -> DataFrame:
        """Add the dot product of the features and `weights`, plus `intercept`, without building the vector."""
        terms = [
            col * float(weight) for col, weight in zip(self._number_columns(), weights)
        ]
        for block in self._blocks:
            coefs = [
                weight
                for column, weight in zip(self.position_columns, weights)
                if column == block
            ]
            terms.append(
                constant_array([0.0, *coefs[-self._block_width(block) :]], "double")[
                    self._slot(block) + 1
                ]
            )
        return self._with_columns(
            df, {name: sum(terms, without_codegen(0.0)) + intercept}
        )

    def _with_columns(self, df: DataFrame, columns: dict[str, Column]) -> DataFrame:
        """Add columns that depend on `_rank`, joining the category lookups if needed."""
        if self.looked_up_as is not None:
            return df.withColumns(columns)
        return (
            join_category_lookups(df, [self])[0]
            .withColumns(columns)
            .drop(*self.lookup_columns)
        )

    def _text(self, name: str) -> Column:
        return _as_ordinal(name) if name in self.ordinals else _as_category(name)

    def _rank(self, name: str) -> Column:
        """Return the value's rank among the training values, or null if it is unseen."""
        if name in self.vocabularies:
            rank = _top_value_rank(self.vocabularies[name], self._text(name))
        else:
            rank = _top_value_rank(self.ordinals[name], _as_number(name), "double")
        return (
            coalesce(rank, self._lookup_column(name))
            if name in self.overflowing
            else rank
        )

    def _slot(self, name: str) -> Column:
        """Return the category's index in its one-hot block, or -1 if it is unseen."""
        return least(
            coalesce(self._rank(name), lit(-1)), lit(self._block_width(name) - 1)
        ).cast("int")

    def _lookup_column(self, name: str) -> str:
        return f"_rank_{self.looked_up_as or 0}_{name}"

    def _stored_ranks(self, name: str) -> DataFrame:
        ranks = self.categories.filter(F.col("column_name") == name).select(
            "value", "rank"
        )
        return ranks.toDF("_value", self._lookup_column(name))

    def _code(self, name: str, fail_on_unseen: bool) -> Column:
        fallback = (
            raise_error(f"A value of {name} was not seen in training")
            if fail_on_unseen
            else lit(-1)
        )
        return coalesce(self._rank(name), fallback)

    def _hot_positions(self) -> Column:
        offsets = constant_array(
            [self.position_columns.index(name) for name in self._blocks], "int"
        )

        def to_vector_index(rank: Column, block: Column) -> Column:
            return when(
                rank.isNotNull(),
                offsets[block] + least(rank, lit(self.max_slots - 1)).cast("int"),
            )

        ranks = array(*map(self._rank, self._blocks)).cast("array<bigint>")
        return F.filter(
            F.transform(ranks, to_vector_index), lambda index: index.isNotNull()
        )

    def _numbers(self, fail_on_unseen: bool = False, kind: str = "double") -> Column:
        """Return the numeric features, which precede the one-hot blocks, as an array.

        The higher-order function keeps this wide projection out of whole-stage code generation. When fused, a chain of
        models generates a method too large for the JVM to compile, which runs many times slower. The function's input
        is interpreted, so only the first feature is passed to it.
        """
        cols = [col.cast(kind) for col in self._number_columns(fail_on_unseen)]
        return concat(
            F.transform(array(*cols[:1]), lambda x: x.cast(kind)), array(*cols[1:])
        )

    def _number_columns(self, fail_on_unseen: bool = False) -> list[Column]:
        codes = (self._code(name, fail_on_unseen) for name in self.ordinals)
        return [
            col.cast("double")
            for col in (*map(F.col, self.plain), *map(self.scaled, self.scales), *codes)
        ]

    @property
    def _blocks(self) -> list[str]:
        return [name for name, vocabulary in self.vocabularies.items() if vocabulary]

    def _block_width(self, name: str) -> int:
        return min(len(self.vocabularies[name]), self.max_slots)


def join_category_lookups(
    df: DataFrame, encodings: Sequence[Encoding]
) -> tuple[DataFrame, list[Encoding]]:
    """Join the category lookups once per column for all encodings. Return the result and encodings bound to it.

    Spark broadcasts the lookup tables if it estimates them to be small enough.
    """
    bound = [
        replace(encoding, looked_up_as=index)
        for index, encoding in enumerate(encodings)
    ]
    lookups = {}
    for encoding in bound:
        for name in encoding.overflowing:
            lookups.setdefault((name, name in encoding.ordinals), []).append(encoding)
    for (name, _), group in lookups.items():
        tables = (encoding._stored_ranks(name) for encoding in group)
        ranks = reduce(
            lambda acc, table: acc.unionByName(table, allowMissingColumns=True), tables
        )
        if len(group) > 1:
            ranks = ranks.groupBy("_value").agg(
                *(F.max(column).alias(column) for column in ranks.columns[1:])
            )
        df = skew_safe_join(
            df.withColumn("_value", group[0]._text(name)), ranks, ["_value"], "left"
        ).drop("_value")
    return df, bound


def feature_array(encoded: DataFrame) -> Column:
    """Return `features` as an array of doubles, whether it is stored as an array or as a vector."""
    is_array = isinstance(encoded.schema[FEATURES].dataType, ArrayType)
    return F.col(FEATURES) if is_array else vector_to_array(F.col(FEATURES))


def _count_training_values(train: DataFrame, features: Features) -> DataFrame:
    """Return the `value_counts` of the ordinal and one-hot columns. Ordinals are cast to string only after counting."""
    ordinal = [
        name for name in dict.fromkeys(features.ordinal) if name not in features.one_hot
    ]
    parts = []
    if ordinal:
        counts = (
            train.select(posexplode(array(*map(_as_number, ordinal))))
            .groupBy("pos", "col")
            .count()
        )
        named_counts = counts.select(
            constant_array(ordinal, "string")[F.col("pos")], _as_ordinal("col"), "count"
        )
        parts.append(named_counts.toDF("column_name", "value", "row_count"))
    if category_cols := {name: _as_category(name) for name in features.one_hot}:
        parts.append(
            value_counts(train.withColumns(category_cols), list(category_cols))
        )
    return reduce(DataFrame.unionByName, parts)


def _as_category(name: str) -> Column:
    return coalesce(F.col(name).cast("string"), lit(MISSING_CATEGORY))


def _fit_scales(train: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    max_abs = train.agg(*(F.max(F.abs(name)) for name in columns)).first()
    return {name: float(value or 1) for name, value in zip(columns, max_abs)}


def _as_number(name: str) -> Column:
    """Cast the column to double. Adding zero normalises -0.0 to 0.0."""
    return F.col(name).cast("double") + 0.0


def _as_ordinal(name: str) -> Column:
    return _as_number(name).cast("string")


def _top_value_rank(
    values: Sequence[str], value: Column, kind: str = "string"
) -> Column:
    top_values = constant_array(values, "string").cast(f"array<{kind}>")
    return get(
        constant_array(range(len(values)), "bigint"),
        array_position(top_values, value).cast("int") - 1,
    )
