"""Schema definitions for the flat sales export and the eleven warehouse tables.

Readers, validation, merges and database DDL are all derived from these definitions.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

MONEY_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(32,2)"


@dataclass(frozen=True)
class Field:
    """A column definition with its Spark SQL type and warehouse constraints."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    domain: tuple[str, ...] = ()
    positive: bool = False
    default: str | None = None


def to_ddl_schema(fields: Iterable[Field]) -> str:
    """Format the fields as a Spark DDL schema string."""
    return ", ".join(f"{field.name} {field.type}" for field in fields)


# A row's position in the export. When deduplicating, "first" means the lowest line number.
LINE_NO = Field("line_no", "bigint", required=True)

LOADED_FIELDS = (
    Field("item_id", "bigint", required=True),
    Field("sale_id", "bigint", required=True),
    Field("sale_date", "date", required=True),
    Field("customer_id", "bigint", required=True),
    Field("first_name", "string", max_length=100),
    Field("last_name", "string", max_length=100),
    Field("email", "string", max_length=255),
    Field("gender", "string", domain=("Female", "Male", "Other")),
    Field("age_range", "string", required=True, max_length=20),
    Field("signup_date", "date"),
    Field("country", "string", required=True, max_length=100),
    Field("product_id", "bigint", required=True),
    Field("product_name", "string", required=True, max_length=255),
    Field("category", "string", required=True, max_length=100),
    Field("brand", "string", required=True, max_length=100),
    Field("color", "string", required=True, max_length=50),
    Field("size", "string", required=True, max_length=10),
    Field("catalog_price", MONEY_TYPE, required=True),
    Field("cost_price", MONEY_TYPE, required=True),
    Field("channel", "string", required=True, max_length=50),
    Field("channel_campaigns", "string", max_length=100),
    Field("quantity", "int", required=True, positive=True),
    Field("original_price", MONEY_TYPE, required=True),
    Field("discount_applied", MONEY_TYPE),
)

# Values derived by the source system. They are never validated or loaded; the views recompute them.
DERIVED_FIELDS = (
    Field("discounted", "int"),
    Field("discount_percent", "string"),
    Field("unit_price", MONEY_TYPE),
    Field("item_total", MONEY_TYPE),
    Field("total_amount", MONEY_TYPE),
)

EXPORT_FIELDS = (*LOADED_FIELDS, *DERIVED_FIELDS)
EXPORT_SCHEMA = to_ddl_schema((LINE_NO, *EXPORT_FIELDS))
FIELDS = {field.name: field for field in EXPORT_FIELDS}

EXPORT_COLUMNS = tuple(FIELDS)
LOADED_COLUMNS = tuple(field.name for field in LOADED_FIELDS)
CONTACT_COLUMNS = ("first_name", "last_name", "email")
CATEGORICAL_COLUMNS = (
    "channel",
    "channel_campaigns",
    "category",
    "brand",
    "color",
    "size",
    "gender",
    "age_range",
    "country",
)

# The order in which export rows are processed when daily loads run by ascending date.
LOAD_ORDER = ("sale_date", "line_no")


@dataclass(frozen=True)
class Table:
    """A warehouse table. The first field is the primary key, and each foreign key has the name of its parent's key.

    `label` is set on tables that list the distinct values of one export column, and names that column.
    """

    name: str
    fields: tuple[Field, ...]
    parents: tuple[Table, ...] = ()
    label: str | None = None

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def text_column(self) -> str:
        """The name of the column that stores the label text in a label table."""
        return self.fields[1].name

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(field.name for field in self.fields)

    @property
    def schema(self) -> str:
        return to_ddl_schema(self.fields)

    @property
    def label_parents(self) -> tuple[Table, ...]:
        return tuple(parent for parent in self.parents if parent.label)

    @property
    def attributes(self) -> tuple[str, ...]:
        """The export columns for an entity's non-key attributes, with label columns in place of their ids."""
        labels = {parent.key: parent.label for parent in self.label_parents}
        return tuple(labels.get(column, column) for column in self.columns[1:])


# An export may omit the discount; the warehouse then stores 0.00.
_STORED_FIELDS = FIELDS | {
    "discount_applied": replace(
        FIELDS["discount_applied"], required=True, default="0.00"
    )
}


def _label_table(
    name: str, key: str, text_column: str, label: str, *extra_fields: Field
) -> Table:
    fields = (
        Field(key, "bigint", required=True),
        replace(FIELDS[label], name=text_column),
        *extra_fields,
    )
    return Table(name, fields, label=label)


def _entity_table(name: str, *column_specs: str | Table) -> Table:
    """Define an entity table from export column names and parent tables, which become foreign keys."""
    fields = tuple(
        _STORED_FIELDS[spec] if isinstance(spec, str) else spec.fields[0]
        for spec in column_specs
    )
    return Table(
        name,
        fields,
        parents=tuple(spec for spec in column_specs if isinstance(spec, Table)),
    )


COUNTRIES = _label_table("countries", "country_id", "country_name", "country")
CATEGORIES = _label_table("categories", "category_id", "category_name", "category")
BRANDS = _label_table("brands", "brand_id", "brand_name", "brand")
COLORS = _label_table("colors", "color_id", "color_name", "color")
SIZES = _label_table("sizes", "size_id", "size_label", "size")
AGE_RANGES = _label_table("age_ranges", "age_range_id", "age_range_label", "age_range")
CHANNELS = _label_table(
    "channels",
    "channel_id",
    "channel_name",
    "channel",
    replace(FIELDS["channel_campaigns"], name="campaign_name"),
)
CUSTOMERS = _entity_table(
    "customers",
    "customer_id",
    *CONTACT_COLUMNS,
    "gender",
    AGE_RANGES,
    "signup_date",
    COUNTRIES,
)
PRODUCTS = _entity_table(
    "products",
    "product_id",
    "product_name",
    CATEGORIES,
    BRANDS,
    COLORS,
    SIZES,
    "catalog_price",
    "cost_price",
)
SALES = _entity_table("sales", "sale_id", "sale_date", CUSTOMERS, CHANNELS)
SALE_ITEMS = _entity_table(
    "sale_items",
    "item_id",
    SALES,
    PRODUCTS,
    "quantity",
    "original_price",
    "discount_applied",
)

LOOKUPS = (COUNTRIES, CATEGORIES, BRANDS, COLORS, SIZES, AGE_RANGES)
LABEL_TABLES = (*LOOKUPS, CHANNELS)
ENTITIES = (CUSTOMERS, PRODUCTS, SALES, SALE_ITEMS)

# In dependency order: every table comes after its parents.
TABLES = (*LABEL_TABLES, *ENTITIES)

# The ten foreign keys as (child, parent) table pairs.
FOREIGN_KEYS = tuple((child, parent) for child in ENTITIES for parent in child.parents)
