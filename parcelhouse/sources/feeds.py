"""Parse queue messages from the freight and CRM CDC feeds into row-level changes.

A message has ``msg_id``, ``topic`` and the JSON payload ``value``. An *image* is a source row in that payload. A
*change* is an image with an integer id, from a well-formed JSON object that references a registered table. Changes
retain their message's columns (``value`` is null for CRM changes) and add:

``table_name``, ``id``
    the table and primary key of the changed row;
``op``, ``known_op``
    insert, update or delete, and whether the source op code was recognised (unknown codes default to insert);
``image``
    the row's fields as strings: a struct of the requested fields, or a map of all fields by default;
``change_order``
    a struct that sorts a row's changes in commit order, which differs from arrival order.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    from_json,
    inline,
    struct,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from parcelhouse.functions.json_text import (
    TEXT_FIELDS,
    quote_decimals,
    with_json_object,
)
from parcelhouse.functions.text import is_blank_sql, list_sql, name_sql, safe_cast_sql
from parcelhouse.operators.changes import DELETE, INSERT, UPDATE
from parcelhouse.sources.registry import (
    CRM,
    FREIGHT,
    TABLES_BY_TOPIC,
    schema_of,
    topic_of,
)

Fields = Sequence[str] | None

# Operation codes used by the two source systems.
OP_CODES = {INSERT: ("I", "INSERT"), UPDATE: ("U", "UPDATE"), DELETE: ("D", "DELETE")}

# Message envelope schema for each feed.
ENVELOPES = {
    FREIGHT: {
        **dict.fromkeys(("table", "op_type", "op_ts", "current_ts", "pos"), "string"),
        **dict.fromkeys(("before", "after"), TEXT_FIELDS),
    },
    CRM: {
        **dict.fromkeys(("database", "table", "type", "sql"), "string"),
        **dict.fromkeys(("id", "es", "ts"), "bigint"),
        "isDdl": "boolean",
        **dict.fromkeys(("data", "old"), f"array<{TEXT_FIELDS}>"),
        **dict.fromkeys(("mysqlType", "sqlType"), TEXT_FIELDS),
    },
}

# SQL predicate that matches CRM schema change (DDL) messages.
IS_DDL_MESSAGE = r"""value RLIKE r'"isDdl"\s*:\s*true'"""

# Freight changes are ordered by the first two fields and CRM changes by the next two; nulls sort first.
CHANGE_ORDER = StructField(
    "change_order",
    StructType()
    .add("op_ts", StringType())
    .add("pos", StringType())
    .add("es", LongType())
    .add("batch_id", LongType())
    .add("msg_id", LongType())
    .add("row_no", IntegerType()),
)


def freight_table_sql(table_expr: str) -> str:
    """Return SQL that strips the uppercase owner prefixes from a freight table name."""
    return rf"regexp_replace({table_expr}, r'[A-Z]+\.', '')"


def crm_table_sql(table_expr: str) -> str:
    """Return SQL that maps a CRM table name to its warehouse name."""
    return f"regexp_replace({table_expr}, '^crm_', 'tbl_')"


def _op_sql(op_expr: str) -> list[str]:
    cases = " ".join(
        f"WHEN {op_expr} IN {list_sql(OP_CODES[op])} THEN '{op}'"
        for op in (UPDATE, DELETE)
    )
    known_codes = list_sql(code for codes in OP_CODES.values() for code in codes)
    return [
        f"CASE {cases} ELSE '{INSERT}' END AS op",
        f"({op_expr} IN {known_codes}) IS TRUE AS known_op",
    ]


def _image_type(fields: Fields) -> str:
    if fields is None:
        return TEXT_FIELDS
    return f"struct<{', '.join(f'{name_sql(name)} string' for name in dict.fromkeys(['id', *fields]))}>"


def _id_sql(image_expr: str) -> str:
    return safe_cast_sql(f"{image_expr}['id']", "bigint")


def _reason_sql(topic: str, is_missing_id: str, has_image: str) -> str:
    return f"""CASE
        WHEN NOT topic <=> '{topic}' THEN 'unknown_topic'
        WHEN envelope IS NULL THEN IF({is_blank_sql("value")}, 'blank', 'malformed')
        WHEN (table_name IN {list_sql(TABLES_BY_TOPIC[topic])}) IS NOT TRUE THEN 'unknown_table'
        WHEN {is_missing_id} THEN IF({has_image}, 'no_id', 'no_image')
    END AS reason"""


def _order_sql(**field_exprs: str) -> str:
    fields = [
        f"CAST({field_exprs.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in CHANGE_ORDER.dataType
    ]
    return f"struct({', '.join(fields)}) AS {CHANGE_ORDER.name}"


def parse_envelopes(
    messages: DataFrame, topic: str, fields: Fields = None
) -> DataFrame:
    """Parse all or selected fields of a feed's messages into ``envelope``, keeping only well-formed JSON objects."""
    envelope_schema = ", ".join(
        f"{name} {ENVELOPES[topic][name]}" for name in fields or ENVELOPES[topic]
    )
    parsed_df = with_json_object(
        messages.where(f"topic = '{topic}'"), "envelope", "value", envelope_schema
    )
    return parsed_df.where("envelope IS NOT NULL")


def _with_envelope(messages: DataFrame, topic: str, schema: str) -> DataFrame:
    """Add the parsed ``envelope`` column. Messages from other topics pass through with a null ``envelope``."""
    return with_json_object(
        messages,
        "envelope",
        when(col("topic") == topic, quote_decimals("value")),
        schema,
    )


def _parse_freight(messages: DataFrame, fields: Fields) -> DataFrame:
    """Parse freight messages. ``before`` doubles the size of an update, so it is parsed only if ``after`` is absent."""
    image_type = _image_type(fields)
    envelope_schema = (
        f"table string, op_type string, op_ts string, pos string, after {image_type}"
    )
    raw_image = "coalesce(get_json_object(value, '$.after'), get_json_object(value, '$.before'))"
    is_missing_after = expr(
        "envelope IS NOT NULL AND get_json_object(value, '$.after') IS NULL"
    )
    before_image = when(
        is_missing_after,
        from_json(quote_decimals("value"), f"before {image_type}")["before"],
    )
    table_and_image = expr(freight_table_sql("envelope.table")), coalesce(
        "envelope.after", before_image
    )
    return (
        _with_envelope(messages, FREIGHT, envelope_schema)
        .select(
            "*", inline(array(struct(*table_and_image))).alias("table_name", "image")
        )
        .selectExpr("*", f"{_id_sql('image')} AS id")
        .selectExpr(
            *messages.columns,
            "table_name",
            "id",
            *_op_sql("envelope.op_type"),
            "image",
            _order_sql(op_ts="envelope.op_ts", pos="envelope.pos", msg_id="msg_id"),
            _reason_sql(FREIGHT, "id IS NULL", f"{raw_image} IS NOT NULL"),
        )
    )


def _parse_crm(messages: DataFrame, fields: Fields) -> DataFrame:
    """Parse CRM messages one image at a time, so that a malformed element does not invalidate the others.

    A message may contain hundreds of images, so payload-sized columns are dropped before the images are exploded.
    """
    envelope_schema = "table string, type string, es string, id string, data array<string>, old array<string>"
    # A JSON-encoded string element would parse as an object. It needs escapes, so check only the few messages with any.
    elements = rf"IF(topic = '{CRM}' AND contains(value, '\\'), from_json(value, 'data array<variant>').data, NULL)"
    image = f"""from_json(IF(startswith(to_json(get(elements, row_no)), '"'), NULL, item), '{_image_type(fields)}')"""
    images = f"""transform(
        IF(table_name IN {list_sql(TABLES_BY_TOPIC[CRM])}, envelope.data, NULL),
        (item, row_no) -> struct(row_no, {image} AS image, get(envelope.old, row_no))
    )"""
    has_image = "get_json_object(value, '$.data') != '[]'"
    return (
        _with_envelope(messages, CRM, envelope_schema)
        .selectExpr(
            "*",
            f"{crm_table_sql('envelope.table')} AS table_name",
            f"explode(array({elements})) AS elements",
        )
        .selectExpr(
            "*",
            f"explode(array(filter({images}, found -> {_id_sql('found.image')} IS NOT NULL))) AS images",
        )
        .selectExpr(
            *messages.columns,
            "table_name",
            *_op_sql("envelope.type"),
            f"{safe_cast_sql('envelope.es', 'bigint')} AS es",
            f"{safe_cast_sql('envelope.id', 'bigint')} AS batch_id",
            _reason_sql(CRM, "get(images, 0) IS NULL", has_image),
            "images",
        )
        .withColumn("value", expr("IF(reason IS NULL, NULL, value)"))
        .selectExpr("*", "inline_outer(images) AS (row_no, image, old)")
        .selectExpr(
            *messages.columns,
            "table_name",
            f"{_id_sql('image')} AS id",
            "op",
            "known_op",
            "image",
            _order_sql(es="es", batch_id="batch_id", msg_id="msg_id", row_no="row_no"),
            "reason",
            "json_object_keys(old) AS given",
        )
    )


_PARSERS = {FREIGHT: _parse_freight, CRM: _parse_crm}
_PARSED_COLUMNS = (
    "table_name",
    "id",
    "op",
    "known_op",
    "image",
    CHANGE_ORDER.name,
    "reason",
)


def parse_messages(
    messages: DataFrame, topics: Sequence[str] | None = None, fields: Fields = None
) -> DataFrame:
    """Parse and validate every message in ``topics`` (all topics by default) with one scan and one parse.

    Each message yields either its changes, with a null ``reason``, or a single row with a rejection ``reason``.
    The feed parsers are chained, and each message takes its output columns from the parser for its topic.
    """
    df = messages.where(f"topic IN {list_sql(topics)}") if topics else messages
    feed_topics = topics or _PARSERS
    for topic in feed_topics:
        df = _PARSERS[topic](df, fields).withColumnsRenamed(
            {name: f"{topic}_{name}" for name in _PARSED_COLUMNS}
        )

    def select_by_topic_sql(name: str) -> str:
        cases = " ".join(f"WHEN '{topic}' THEN {topic}_{name}" for topic in feed_topics)
        default = "'unknown_topic'" if name == "reason" else "NULL"
        return f"CASE topic {cases} ELSE {default} END AS {name}"

    return df.selectExpr(*messages.columns, *map(select_by_topic_sql, _PARSED_COLUMNS))


def filter_accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the valid changes from parsed messages."""
    return parsed_df.where("reason IS NULL").drop("reason")


def filter_rejected(parsed_df: DataFrame) -> DataFrame:
    """Return rejected messages with their full payload, so that they can be repaired and replayed."""
    return parsed_df.where("reason IS NOT NULL").select(
        "msg_id", "topic", "reason", "value"
    )


def prefilter_by_table(messages: DataFrame, tables: Iterable[str]) -> DataFrame:
    """Drop freight messages whose leading ``table`` field is not in ``tables``, without parsing the JSON."""
    table_expr = r"""regexp_extract(substring_index(value, ',', 1), r'^\{"table":"([^"\\]+)"\z', 1)"""
    return messages.where(
        f"topic != '{FREIGHT}' OR {freight_table_sql(table_expr)} IN {list_sql(['', *tables])}"
    )


def parse_changes(
    messages: DataFrame,
    topic: str,
    tables: Sequence[str] | None = None,
    fields: Fields = None,
) -> DataFrame:
    """Parse one feed's changes, optionally limited to ``tables``. Requesting fewer ``fields`` speeds up parsing.

    CRM changes also include ``given``: the names of the columns that an update reports as changed.
    """
    messages = messages.where(f"topic = '{topic}'")
    if tables is None:
        return filter_accepted(_PARSERS[topic](messages, fields))
    return filter_accepted(
        _PARSERS[topic](prefilter_by_table(messages, tables), fields)
    ).where(f"table_name IN {list_sql(tables)}")


def extract_ddl_statements(messages: DataFrame) -> DataFrame:
    """Extract the SQL ``statement``, table name and ``commit`` position from each CRM DDL message."""
    ddl_df = parse_envelopes(
        messages.where(IS_DDL_MESSAGE), CRM, ["table", "sql", "es", "id"]
    ).selectExpr(
        "msg_id",
        "topic",
        f"{crm_table_sql('envelope.table')} AS table_name",
        "envelope.sql AS statement",
        "array(coalesce(envelope.es, -1), coalesce(envelope.id, -1)) AS commit",
    )
    return ddl_df.where(
        f"table_name IN {list_sql(TABLES_BY_TOPIC[CRM])} AND statement != ''"
    )


def with_image_arrays(
    changes: DataFrame, schemas: Mapping[str, Iterable[StructField]]
) -> DataFrame:
    """Project each image to a string array in its table's column order, for ``to_typed_rows`` with the same schema."""
    entries = [
        f"'{table}', array{list_sql(column.name for column in schema)}"
        for table, schema in schemas.items()
    ]
    return changes.withColumn(
        "image",
        expr(f"transform(map({', '.join(entries)})[table_name], name -> image[name])"),
    )


def to_typed_rows(
    changes: DataFrame, schema: Iterable[StructField], *passthrough_columns: str
) -> DataFrame:
    """Select ``passthrough_columns``, then the image fields cast to ``schema`` (null if missing or invalid)."""
    columns = list(schema)
    raw_exprs = [f"image.{name_sql(column.name)}" for column in columns]
    if isinstance(changes.schema["image"].dataType, MapType):
        # Use a single transform: a map lookup per column would generate a method too large to be JIT-compiled.
        names = list_sql(column.name for column in columns)
        changes = changes.selectExpr(
            "*", f"transform(array{names}, name -> image[name]) AS texts"
        )
        raw_exprs = [f"get(texts, {index})" for index in range(len(columns))]
    elif isinstance(changes.schema["image"].dataType, ArrayType):
        raw_exprs = [f"get(image, {index})" for index in range(len(columns))]
    cast_exprs = [
        f"{safe_cast_sql(raw_expr, column.dataType.simpleString())} AS {name_sql(column.name)}"
        for raw_expr, column in zip(raw_exprs, columns)
    ]
    return changes.selectExpr(*passthrough_columns, *cast_exprs)


def parse_table_changes(
    messages: DataFrame, table: str, columns: Fields = None
) -> DataFrame:
    """Parse one table's changes into typed rows with ``op``, ``change_order`` and all or selected ``columns``."""
    schema = schema_of(table)
    columns = columns or schema.names
    changes = parse_changes(messages, topic_of(table), [table], columns)
    return to_typed_rows(
        changes, [schema[name] for name in columns], "op", CHANGE_ORDER.name
    )
