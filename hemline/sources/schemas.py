"""Table schema definitions and the logic for conforming source data to them."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemline.errors import MissingColumnError
from hemline.functions.csv_records import standard_name
from hemline.functions.keys import context_from_tag, context_key, standard_code
from hemline.functions.measurements import ten_point_rating
from hemline.functions.numeric import decimal_number, whole_number
from hemline.scaling.scratch import checkpoint
from hemline.sources.csv_files import SKIPPED_LINE_COLUMN


@dataclass(frozen=True)
class Field:
    """A column definition. Source columns are matched by ``name`` first, then by ``aliases`` in order."""

    name: str
    type: str = "string"
    required: bool = True
    aliases: tuple[str, ...] = ()

    @property
    def names(self) -> tuple[str, ...]:
        return (self.name, *self.aliases)


@dataclass(frozen=True)
class Schema:
    """A table schema.

    ``readers`` maps source column names to functions that parse their text into field values. ``derived``
    columns are computed from the fields. ``row_id`` names the ID field, which is generated in file order when no
    source provides it. ``keeps_others`` passes undeclared columns through with normalized names. ``keeps_empty``
    reads a quoted empty CSV field as an empty string instead of null.
    """

    name: str
    fields: tuple[Field, ...]
    readers: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    derived: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    row_id: str | None = None
    keeps_others: bool = False
    keeps_empty: bool = False

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column.name} {column.type}" for column in self.fields)

    def requiring(self, *names: str) -> Schema:
        """Return a copy in which only the named columns are required."""
        return replace(
            self,
            fields=tuple(
                replace(column, required=column.name in names) for column in self.fields
            ),
        )

    def with_others(self) -> Schema:
        """Return a copy that passes undeclared columns through."""
        return replace(self, keeps_others=True)

    def with_skipped(self) -> Schema:
        """Return a copy that flags CSV lines with too many fields for counting. The caller must drop those rows."""
        return replace(
            self, fields=(*self.fields, _optional_field(SKIPPED_LINE_COLUMN, "boolean"))
        )

    @property
    def keeps_skipped(self) -> bool:
        return any(column.name == SKIPPED_LINE_COLUMN for column in self.fields)

    def absent_from(self, df: DataFrame) -> list[Field]:
        source_columns = set(map(standard_name, df.columns))
        return [
            column for column in self.fields if source_columns.isdisjoint(column.names)
        ]

    def read_value(
        self,
        column: Field,
        source_name: str,
        value: Column,
        source_type: str = "string",
    ) -> Column:
        """Parse or cast a source value for ``column``, based on the source column's name and type."""
        if source_name in self.readers:
            return self.readers[source_name](value.cast("string"))
        if (source_type, column.type) == ("string", "double"):
            return decimal_number(value)
        if source_type == "string" and column.type in ("int", "bigint"):
            return whole_number(value, column.type)
        return value.try_cast(column.type)

    def conform(self, *sources: DataFrame) -> DataFrame:
        """Rename and cast the sources to this schema, then union them. Missing optional columns are null."""
        df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            map(self._select_fields, sources),
        )
        df = df.withColumns(
            {name: build_expr() for name, build_expr in self.derived.items()}
        )
        absent_ids = [
            column
            for source in sources
            for column in self.absent_from(source)
            if column.name == self.row_id
        ]
        if not absent_ids:
            return df
        if df.isStreaming:
            raise MissingColumnError(
                f"{self.name} lacks {self.row_id}, and the rows of a stream cannot be numbered"
            )
        if len(absent_ids) < len(sources):
            raise MissingColumnError(
                f"{self.name} lacks {self.row_id} in some files; new ones could clash with others"
            )
        # Generated IDs depend on input partitioning, so checkpoint them to keep them stable downstream.
        return checkpoint(
            df.withColumn(self.row_id, F.monotonically_increasing_id()), eager=False
        )

    def _select_fields(self, df: DataFrame) -> DataFrame:
        source_columns: dict[str, tuple[int, str]] = {}
        for position, (name, source_type) in enumerate(df.dtypes):
            source_columns.setdefault(standard_name(name), (position, source_type))

        new_names = [f"_unused_{position}" for position in range(len(df.columns))]
        expressions, missing = {}, []
        for column in self.fields:
            source_name = next(
                (name for name in column.names if name in source_columns), None
            )
            if source_name:
                position, source_type = source_columns[source_name]
                new_names[position] = column.name
                if source_name in self.readers or source_type != column.type:
                    expressions[column.name] = self.read_value(
                        column, source_name, F.col(column.name), source_type
                    )
            elif column.required and column.name != self.row_id:
                missing.append(" or ".join(column.names))
            else:
                expressions[column.name] = F.lit(None).cast(column.type)
        if missing:
            raise MissingColumnError(
                f"{self.name} lacks {', '.join(missing)}; it has {df.columns}"
            )
        output_columns = [column.name for column in self.fields]
        for name, (position, _) in source_columns.items():
            if self.keeps_others and name and new_names[position] not in output_columns:
                new_names[position] = name
                output_columns.append(name)
        return df.toDF(*new_names).withColumns(expressions).select(output_columns)


def _optional_field(name: str, data_type: str = "string") -> Field:
    return Field(name, data_type, required=False)


_PRODUCT_CODE_READERS = {"product_code": standard_code}

# Descriptive catalog columns, in the order they are concatenated into a product's text.
ARTICLE_TEXT_COLUMNS = (
    "detail_desc",
    "prod_name",
    "product_type_name",
    "product_group_name",
    "graphical_appearance_name",
    "colour_group_name",
    "perceived_colour_value_name",
    "perceived_colour_master_name",
    "department_name",
    "index_name",
    "index_group_name",
    "section_name",
    "garment_group_name",
)

ARTICLES = Schema(
    "articles",
    (
        Field("article_id", "bigint"),
        Field("product_code"),
        *map(Field, ARTICLE_TEXT_COLUMNS),
    ),
    readers=_PRODUCT_CODE_READERS,
    row_id="article_id",
).requiring("product_code", "prod_name", "product_type_name")

OCCASIONS = Schema(
    "occasions",
    (Field("occasion"), Field("list_order", "bigint"), Field("description")),
)

STOP_WORDS = Schema("stop_words", (Field("word"), Field("list_name")))

PRODUCT_VECTORS = Schema(
    "product_vectors",
    (Field("product_code"), Field("embedding", "array<float>")),
    readers=_PRODUCT_CODE_READERS,
)

RENTAL_REVIEWS = Schema(
    "rental_reviews",
    (
        Field("review_id", "bigint"),
        Field("user_id", "bigint"),
        Field("item_id", "bigint"),
        Field("rating", "double"),
        _optional_field("review_text"),
        _optional_field("rented_for"),
        Field("category"),
        Field("height"),
        _optional_field("weight"),
        Field("bust_size"),
        Field("size"),
        Field("fit"),
        _optional_field("reviewed_at", "timestamp"),
    ),
    row_id="review_id",
)

SHOP_REVIEWS = Schema(
    "shop_reviews",
    (
        Field("review_id", "bigint"),
        Field("user_id", "bigint"),
        Field("item_id", "bigint"),
        Field("quality", aliases=("rating",)),
        _optional_field("review_text"),
        Field("category"),
        Field("height"),
        _optional_field("weight"),
        Field("bra_size", "double"),
        Field("cup_size"),
        Field("size"),
        Field("fit"),
        _optional_field("reviewed_at", "timestamp"),
    ),
    row_id="review_id",
)

# Recommendation requests entered by shoppers. Measurements use the same format as shop reviews.
REQUESTS = Schema(
    "requests",
    (
        Field("request_id", "bigint", aliases=("review_id",)),
        Field("occasion", aliases=("rented_for",)),
        Field("height"),
        Field("size"),
        _optional_field("bra_size", "double"),
        _optional_field("cup_size"),
    ),
    row_id="request_id",
)

RATING_PATCHES = Schema(
    "rating_patches",
    (
        Field("user_id", "bigint"),
        Field("item_id", "bigint"),
        Field("rating", "double"),
        _optional_field("patched_at", "timestamp"),
    ),
)

RENTALS = Schema(
    "rentals",
    (
        Field("rental_id", "bigint", aliases=("review_id",)),
        Field("user_id", "bigint"),
        Field("product_code"),
        Field("body_group", "int", aliases=("cluster_id", "body_cluster")),
        Field("rented_for"),
        Field("rating", "double", aliases=("quality",)),
        Field("fit"),
        _optional_field("height_cm", "double"),
        _optional_field("rented_at", "timestamp"),
    ),
    readers={**_PRODUCT_CODE_READERS, "quality": ten_point_rating},
    derived={"context": lambda: context_key(F.col("body_group"), F.col("rented_for"))},
    row_id="rental_id",
)

HOLDOUT_RENTALS = replace(
    RENTALS,
    name="holdout_rentals",
    fields=(*RENTALS.fields, _optional_field("context_tag")),
).requiring("user_id", "product_code", "body_group", "rented_for", "rating")

# CSV files with differing headers, one row per unparsed record.
REVIEW_LINES = Schema(
    "review_lines",
    (
        Field("file_name"),
        Field("line_no", "bigint"),
        Field("line_text", aliases=("line_bytes",)),
    ),
    readers={"line_bytes": F.make_valid_utf8},
)

CATALOG_LINES = Schema(
    "catalog_lines",
    (Field("file_name"), Field("line_no", "bigint"), Field("line_bytes", "binary")),
)

CATALOG_EXPORT = Schema(
    "catalog_export",
    (Field("product_code"), Field("prod_name")),
    readers=_PRODUCT_CODE_READERS,
)

_ALIASED_CODE_FIELD = Field("product_code", aliases=("product_id", "article_id"))
_ALIASED_RATING_FIELD = Field("rating", "double", aliases=("quality",))
_ALIASED_SIZE_FIELD = Field("size_scaled", "double", aliases=("size_scaled_0_to_10",))
_ALIASED_FIELD_READERS = {
    **dict.fromkeys(_ALIASED_CODE_FIELD.names, standard_code),
    "quality": ten_point_rating,
}

REVIEW_EXPORT = Schema(
    "review_export",
    (
        _optional_field("user_id"),
        _ALIASED_CODE_FIELD,
        _ALIASED_RATING_FIELD,
        Field("rented_for"),
        Field("bra_size"),
        Field("cup_size"),
        _ALIASED_SIZE_FIELD,
        _optional_field("review_text"),
    ),
    readers=_ALIASED_FIELD_READERS,
)

# Intermediate tables, written by one job and read by downstream jobs.

CATALOG_LABELS = Schema(
    "catalog_labels",
    (
        Field("product_code"),
        *(
            column
            for rank in "123"
            for column in (Field(f"top{rank}"), Field(f"score{rank}", "double"))
        ),
    ),
    readers=_PRODUCT_CODE_READERS,
)

TRAIN_SET = Schema(
    "train_set",
    (
        _ALIASED_CODE_FIELD,
        _optional_field("prod_name"),
        Field("review_id", "bigint"),
        _optional_field("user_id", "bigint"),
        _ALIASED_RATING_FIELD,
        _optional_field("fit"),
        Field("height_cm", "double"),
        _optional_field("weight_kg", "double"),
        Field("bra_size"),
        Field("cup_size"),
        _ALIASED_SIZE_FIELD,
        Field("rented_for"),
    ),
    readers=_ALIASED_FIELD_READERS,
    row_id="review_id",
    keeps_others=True,
    keeps_empty=True,
)

TEST_SET = replace(TRAIN_SET, name="test_set")

_PAIR_READERS = {
    **_PRODUCT_CODE_READERS,
    "context": lambda context: F.coalesce(context_from_tag(context), context),
}

MEAN_RATINGS = Schema(
    "mean_ratings",
    (Field("context"), Field("product_code"), Field("mean_rating", "double")),
    readers=_PAIR_READERS,
)

SMOOTHED_SCORES = Schema(
    "smoothed_scores",
    (
        Field("context"),
        Field("product_code"),
        Field("cf_rating_score", "double"),
        Field("cf_fit_score", "double"),
        Field("n_users", "bigint", aliases=("n_reviews",)),
    ),
    readers=_PAIR_READERS,
)
