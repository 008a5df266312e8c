"""Access to a job's input and output tables, and the lineage between them.

offers, orders ── lines ─┬─ clean_lines ── kept_lines ── labelled_lines
                         ├─ cost_lines
                         └─ prorated lines
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from bidlane.functions.freight import is_offered_by_deadline
from bidlane.functions.work_calendar import CALIFORNIA, NATIONAL, WorkCalendar
from bidlane.operators.bidding import (
    LABEL_INPUTS,
    LABELS,
    label_without_outliers,
    with_running_counts,
)
from bidlane.operators.cleaning import (
    COST_INPUTS,
    build_cost_features,
    located_lines,
    with_clean_features,
)
from bidlane.operators.geography import (
    CITY_PAIR,
    compute_centroids,
    fill_miles,
    with_cities,
)
from bidlane.operators.joins import join_by_order
from bidlane.operators.lines import (
    find_skewed_offer_hashes,
    join_exploded_feeds_bucketed,
    plan_line_buckets,
    build_offer_lines_bucketed,
    build_offer_lines,
    offer_mentions,
    order_mentions,
    prorate,
    filter_on_time,
)
from bidlane.operators.outliers import OUTLIER_INPUTS, drop_outliers
from bidlane.sources import schemas
from bidlane.sources.buckets import Buckets
from bidlane.sources.folders import Folder
from bidlane.sources.inputs import (
    ModificationTimeRange,
    fingerprint,
    has_table,
    get_latest_modification_time,
    read_table,
)
from bidlane.sources.scratch import (
    materialize,
    create_scratch_folder,
    create_small_dataframe,
)
from bidlane.sources.stored import Publication, StoredTable

CLEAN_LINES = "clean_lines"
KEPT_LINES = "kept_lines"
LABELLED_LINES = "labelled_lines"
COST_LINES = "cost_lines"
ORDER_TABLE = "order_table"

LOOKUP_TABLES = (
    schemas.ZONE_VERTICES,
    schemas.HOLIDAYS,
    schemas.US_PLACES,
    schemas.CA_PLACES,
)


@dataclass(eq=False)
class Warehouse:
    """The input tables in `data_dir` and the output tables in `output_dir`, which defaults to a scratch folder.

    Methods named after a stored table load it if an earlier job wrote it to `output_dir` from the current input
    files. Otherwise they derive it, selecting only the requested columns. `legacy` enables the older cleaning
    rules and writes their results to a subfolder, so the two outputs never mix.

    Large offer feeds are joined to their orders using `buckets` on the order key, chosen when lines are derived. The
    clean, kept, labelled and cost lines preserve that bucketing, so full-width rows are never shuffled.
    """

    spark: SparkSession
    data_dir: str
    output_dir: str | None = None
    legacy: bool = False
    order_files: ModificationTimeRange | None = field(default=None, kw_only=True)
    buckets: Buckets | None = field(default=None, init=False)

    def reopened(self, order_files: ModificationTimeRange | None = None) -> "Warehouse":
        """Return a copy that sees the current input files; this instance keeps its cached file listing.

        `order_files` restricts the copy's `orders` and `order_origin` to order files modified in that range.
        """
        return replace(self, order_files=order_files)

    @cached_property
    def output(self) -> Folder:
        folder = (
            Folder(self.spark, self.output_dir)
            if self.output_dir
            else create_scratch_folder(self.spark)
        )
        return folder / "legacy" if self.legacy else folder

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.output / name)

    def origin(self) -> str:
        """Return the current input fingerprint. It is stored with each derived table to detect staleness.

        If `data_dir` contains only the lookup tables, the input is the clean lines stored from landed exports.
        """
        if (
            not has_table(self.spark, self.data_dir, schemas.OFFERS)
            and self.table(CLEAN_LINES).exists()
        ):
            return self.table(CLEAN_LINES).origin()
        return fingerprint(
            self.spark, self.data_dir, (schemas.OFFERS, schemas.ORDERS, *LOOKUP_TABLES)
        )

    def order_origin(self) -> str:
        """Return a fingerprint like `origin`, for tables derived only from the orders and lookup tables."""
        return fingerprint(
            self.spark,
            self.data_dir,
            (schemas.ORDERS, *LOOKUP_TABLES),
            self.order_files,
        )

    def latest_order_file(self) -> int:
        return get_latest_modification_time(self.spark, self.data_dir, schemas.ORDERS)

    def has(self, name: str) -> bool:
        """Return whether the derived table is stored and up to date with the input."""
        if not self.output_dir or not self.table(name).exists():
            return False
        is_current = self.table(name).origin() == self.origin()
        if not is_current:
            logging.getLogger(__name__).warning(
                "%s is stale, since its input has changed; deriving it anew", name
            )
        return is_current

    def store(
        self,
        name: str,
        derive: Callable[[], DataFrame],
        get_buckets: Callable[[], Buckets | None] = lambda: None,
    ) -> DataFrame:
        """Overwrite a derived table. The fingerprint is taken first, so concurrent input changes make it stale.

        The fingerprint and the bucketing benefit later jobs. Without `output_dir` the fingerprint is skipped, and so
        is `get_buckets` unless the lines are already bucketed.
        """
        input_fingerprint = self.origin() if self.output_dir else None
        df = derive()
        return self.table(name).replace(
            df,
            input_fingerprint,
            get_buckets() if self.output_dir or self.buckets else None,
        )

    def publication(self, name: str) -> Publication:
        return Publication(self.output / name)

    def report(self, name: str, rows: Sequence[Sequence], schema: str) -> None:
        """Store summary metrics next to a job's main result, and log them for runs that persist no output."""
        self.table(name).replace(create_small_dataframe(self.spark, rows, schema))
        logging.getLogger(__name__).info("%s (%s): %s", name, schema, rows)

    def read(self, table: schemas.Table) -> DataFrame:
        period = self.order_files if table is schemas.ORDERS else None
        return read_table(self.spark, self.data_dir, table, period=period)

    @cached_property
    def offers(self) -> DataFrame:
        return self.read(schemas.OFFERS)

    @cached_property
    def orders(self) -> DataFrame:
        return self.read(schemas.ORDERS)

    @cached_property
    def hot_offers(self) -> list[int]:
        return find_skewed_offer_hashes(self.offers, self.orders)

    @cached_property
    def _line_buckets(self) -> Buckets | None:
        return plan_line_buckets(self.offers, self.orders)

    @cached_property
    def zones(self) -> DataFrame:
        return compute_centroids(self.read(schemas.ZONE_VERTICES))

    def calendar(self, code: str) -> WorkCalendar:
        return WorkCalendar.from_table(self.read(schemas.HOLIDAYS), code)

    def with_cities(self, df: DataFrame) -> DataFrame:
        return with_cities(
            df, self.read(schemas.US_PLACES), self.read(schemas.CA_PLACES)
        )

    def orders_with_cities(self) -> DataFrame:
        return self.with_cities(order_mentions(self.orders))

    def lines(self) -> DataFrame:
        return build_offer_lines(self.offers, self.orders)

    def prorated_lines(self) -> DataFrame:
        return prorate(filter_on_time(self.lines()), self.hot_offers)

    def priced_lines(self) -> DataFrame:
        """Return the prorated lines with a positive rate."""
        return self.prorated_lines().filter("rate > 0")

    def filled_lines(self, *columns: str) -> DataFrame:
        """Return the lines offered by the deadline, with their cities, creation time, imputed miles and `columns`."""
        lines = self.with_cities(self.lines().filter(is_offered_by_deadline()))
        return fill_miles(
            materialize(lines.select(*CITY_PAIR, "created_at", "miles", *columns))
        )

    def located_lines(self) -> DataFrame:
        self.buckets = self._line_buckets
        if not self.buckets:
            return located_lines(self.lines(), self.zones, self.hot_offers)
        lines = build_offer_lines_bucketed(self.offers, self.orders, self.buckets)
        return located_lines(
            lines, materialize(self.zones), self.hot_offers, self.buckets
        )

    def materialize_lines(self, lines: DataFrame) -> DataFrame:
        """Materialize a DataFrame derived from the located or cost lines, preserving their bucketing."""
        return (
            self.buckets.materialize(lines)
            if self.buckets and "order_ref" in lines.columns
            else materialize(lines)
        )

    def join_by_order(self, lines: DataFrame, orders: DataFrame, how: str) -> DataFrame:
        """Join a DataFrame derived from the located or cost lines to a table with one row per order."""
        return join_by_order(lines, orders, how, is_bucketed=bool(self.buckets))

    def with_clean_features(self, located_df: DataFrame) -> DataFrame:
        return with_clean_features(located_df, self.calendar(CALIFORNIA), self.legacy)

    def derive_clean_lines(self) -> DataFrame:
        return self.with_clean_features(self.located_lines())

    def derive_cost_lines(self) -> DataFrame:
        self.buckets = self._line_buckets
        if self.buckets:
            lines = join_exploded_feeds_bucketed(
                offer_mentions(self.offers), self.orders_with_cities(), self.buckets
            )
            lines = lines.filter(is_offered_by_deadline()).select(
                *CITY_PAIR, "created_at", "miles", *COST_INPUTS
            )
            imputed_df = fill_miles(self.buckets.materialize(lines), self.buckets)
        else:
            imputed_df = self.filled_lines(*COST_INPUTS)
        return build_cost_features(
            imputed_df,
            self.calendar(NATIONAL),
            self.legacy,
            self.hot_offers,
            self.buckets,
        )

    def clean_lines(self, *columns: str) -> DataFrame:
        """Return `columns` of the clean lines, materialized for repeated reads."""

        def derive(column_names: list[str]) -> DataFrame:
            return self.materialize_lines(
                self.derive_clean_lines().select(column_names)
            )

        return self._load_or(CLEAN_LINES, columns, derive)

    def cost_lines(self, *columns: str, only: Column | None = None) -> DataFrame:
        """Return `columns` of the cost lines, materialized for repeated reads. `only` is an optional row filter."""

        def apply_filter(lines: DataFrame) -> DataFrame:
            return lines if only is None else lines.filter(only)

        def derive(column_names: list[str]) -> DataFrame:
            return self.materialize_lines(
                apply_filter(self.derive_cost_lines().select(column_names))
            )

        return apply_filter(self._load_or(COST_LINES, columns, derive))

    def kept_lines(self, *columns: str) -> DataFrame:
        """Return `columns` of the clean lines with outliers removed. Intended for a single read."""

        def derive(column_names: list[str]) -> DataFrame:
            clean_df = self.clean_lines(*column_names, *OUTLIER_INPUTS)
            return drop_outliers(
                clean_df, legacy=self.legacy, is_bucketed=bool(self.buckets)
            )

        return self._load_or(KEPT_LINES, columns, derive)

    def labelled_lines(self, *columns: str) -> DataFrame:
        """Return `columns` of the labelled lines. Intended for a single read."""

        def derive(column_names: list[str]) -> DataFrame:
            input_columns = (
                name
                for name in (*column_names, *LABEL_INPUTS, *OUTLIER_INPUTS)
                if name not in LABELS
            )
            return label_without_outliers(
                self.clean_lines(*input_columns), legacy=self.legacy
            )

        return self._load_or(LABELLED_LINES, columns, derive)

    def lines_on_arrival(self, *columns: str) -> DataFrame:
        """Return `columns` of the labelled lines, with offer counts as of each arrival. Intended for a single read."""
        labelled_df = self.labelled_lines(*LABEL_INPUTS, *columns)
        as_of_df = (
            with_running_counts(labelled_df, [])
            if self.buckets
            else with_running_counts(materialize(labelled_df))
        )
        return as_of_df.select(list(dict.fromkeys(columns)))

    def _load_or(
        self,
        name: str,
        columns: Sequence[str],
        derive: Callable[[list[str]], DataFrame],
    ) -> DataFrame:
        column_names = list(dict.fromkeys(columns))
        df = self.table(name).read() if self.has(name) else derive(column_names)
        schemas.require_columns(df, column_names, name)
        return df.select(column_names)
