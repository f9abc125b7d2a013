"""Generate a small dataset in which nearly every row is an edge case.

All data is synthetic, including the names, phone numbers and deliberately corrupted messages. Values are drawn
from small pools so that duplicate keys, ties and unmatched join keys are common.
"""

from __future__ import annotations

import json
import random
from pathlib import Path

from pyspark.sql.types import StructField

from parcelhouse.sources.registry import CRM, TABLES_BY_TOPIC, schema_of
from parcelhouse.sources.snapshot import SNAPSHOT_TABLES
from tests.support import (
    make_crm_message,
    make_freight_message,
    make_file_line_rows,
    make_message_rows,
    write_data_folder,
)

# Dates around New Year, a DST gap, and the boundaries of the nightly runs and lifecycle stages.
DAYS = """
    2022-12-31 2023-01-01 2023-03-12 2023-06-19 2023-06-20 2023-09-16 2023-09-17 2023-12-15 2023-12-16 2023-12-17
    2024-01-01 2024-02-14 2024-02-29 2024-03-01 2024-03-04 2024-03-05 2024-03-10 2024-03-13 2024-03-14 2024-03-14
    2024-03-14 2024-03-15 2024-03-16 2034-03-14
""".split()
TIMES_OF_DAY = ["00:00:00", "02:30:00", "12:00:00", "12:00:01", "23:59:59"]
INVALID_TIMESTAMPS = [
    "",
    "0000-00-00 00:00:00",
    "2023-02-30 10:00:00",
    "2023/6/2 9:05",
    "2024-03-14",
    "2024-03-14 24:00:00",
    "2024-03-14T10:00:00",
    "2024-03-14 10:00:00\n",
    "2100-01-01 00:00:00",
    "Mon Jun 02 09:05:00 CST 2023",
    "Fri Feb 30 09:05:00 CST 2023",
    "1685667900",
    "9999999999",
]
TEXTS = [
    "",
    " ",
    "NULL",
    "call first",
    "Call First",
    " 加急\t",
    'a "b" \\',
    "two\nlines",
    "　📦",
    "￮",
    "1",
    "2",
]
NUMBERS_AS_TEXT = [
    "1",
    "2",
    "3",
    "0",
    "01",
    "2.5",
    "-0.5",
    "12t",
    "sold",
    "",
    "99999999999",
]
DOCUMENT_NUMBERS = ["N1", "N1", "N1", "N2", "N3", "N4", "N5", "n1", "N2 ", ""]


class DirtyDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def value(self, table: str, field: StructField):
        name = field.name
        data_type = field.dataType.simpleString()
        if self.sometimes(0.1):
            return None
        if name.endswith("dt"):
            return (
                self.pick(INVALID_TIMESTAMPS)
                if self.sometimes(0.2)
                else f"{self.pick(DAYS)} {self.pick(TIMES_OF_DAY)}"
            )
        if (table, name) == ("tbl_codes", "type"):
            return self.pick([9, 10, 16, 17, 18])
        if name in ("distance", "duration"):
            return self.pick([0, -90, 45, 600, 10_000_000, 10_000_001, 2**31])
        if data_type == "double":
            return self.pick([0.0, 0.25, 12.5, -7.75, 1000.0])
        if data_type == "int" or (data_type == "bigint" and name == "state"):
            return self.pick([0, 1, 1, 1, 2, 2, 3])
        if data_type == "bigint":
            return self.pick(
                [1, 1, 2, 3, 99, self.random.randrange(9), self.random.randrange(30)]
            )
        if name in ("code", "state", "given_load"):
            return self.pick(NUMBERS_AS_TEXT)
        if name == "mobile":
            return self.pick(
                ["", " ", "100", " 100", *[f"10{suffix}" for suffix in range(40)]]
            )
        return self.pick(
            DOCUMENT_NUMBERS if name.endswith("number") or name == "pw_bill" else TEXTS
        )

    def row(self, table: str, row_id) -> dict:
        return {
            **{field.name: self.value(table, field) for field in schema_of(table)},
            "id": row_id,
        }

    def image(self, table: str, stringify: bool) -> dict:
        invalid_id = self.pick([None, "x", 1.5, 2**63, " 4"])
        row_id = (
            invalid_id
            if self.sometimes(0.05)
            else self.pick([1, 2, self.random.randrange(-1, 200, 13)])
        )
        image = {}
        for name, value in self.row(table, row_id).items():
            if self.sometimes(0.02):
                image[name] = self.pick(["n/a", 2**40, 0.5, True])
            elif value is not None or self.sometimes(0.5):
                image[name] = str(value) if stringify and value is not None else value
        return (
            {**image, "tier": self.pick(["gold", None])}
            if self.sometimes(0.05)
            else image
        )

    def freight_message(self) -> tuple[str, str]:
        fact_tables = [
            "tbl_express_bill",
            "tbl_waybill",
            "tbl_transport_record",
            "tbl_express_package",
        ]
        table = self.pick([*fact_tables * 4, "tbl_pkg", "tbl_codes", "tbl_job"])
        before = self.image(table, self.sometimes(0.2)) if self.sometimes(0.6) else None
        after = (
            self.image(table, self.sometimes(0.2))
            if self.sometimes(0.85)
            else self.pick([None, None, None, 5])
        )
        envelope_overrides = [
            {"op_ts": None},
            {"pos": None},
            {"op_ts": "2024-03-18 12:00:00.000000"},
            {"op_ts": "2024-03-10 02:30:00.500000"},
            {"op_ts": "soon"},
            *[
                {"table": name}
                for name in (
                    table,
                    f"EAST.FREIGHT.{table}",
                    f"east.{table}",
                    "tbl_customer",
                    None,
                )
            ],
        ]
        op = self.pick(
            ["I", "I", "U", "U", "U", "D", "UPDATE", "DELETE", "d", "PK", None]
        )
        envelope = self.pick(envelope_overrides) if self.sometimes(0.25) else {}
        return make_freight_message(
            table, op, self.random.randrange(8), after, before, **envelope
        )

    def crm_message(self) -> tuple[str, str]:
        table = self.pick([*TABLES_BY_TOPIC[CRM], "tbl_customer"])
        data = [self.image(table, True) for _ in range(self.pick([0, 1, 1, 2, 4]))]
        data += self.pick([[], [], data[-1:], [None, 7]])
        old = [
            dict.fromkeys(self.random.sample(schema_of(table).names, 2))
            for _ in range(self.pick([0, 1, 4]))
        ]
        return make_crm_message(
            self.pick(
                [table.replace("tbl_", "crm_")] * 6
                + [table, "crm_session", "crm_waybill"]
            ),
            self.pick(["INSERT", "UPDATE", "UPDATE", "DELETE", "update", None]),
            self.pick([None, 9, 10, 11, 100]),
            data if self.sometimes(0.92) else self.pick([None, {"id": "1"}]),
            old or None,
            id=self.pick([None, 9, 10]),
        )

    def messages(self, count: int) -> list[tuple[str, str | None]]:
        messages = []
        for _ in range(count):
            topic, value = (
                self.freight_message() if self.sometimes(0.75) else self.crm_message()
            )
            edge_cases = [
                (topic, text)
                for text in (
                    None,
                    " \t",
                    "[]",
                    "{}",
                    "null",
                    f"[{value}]",
                    f"{value} x",
                    value * 2,
                    value[:-1],
                    value[:90],
                )
            ]
            edge_cases += [
                ("audit", value),
                (topic, json.dumps(json.loads(value), indent=1)),
            ]
            messages.append(
                self.pick(edge_cases) if self.sometimes(0.12) else (topic, value)
            )
            if self.sometimes(0.15):
                messages.append(self.pick(messages))
        return messages

    def export_file(self, table: str, file_stem: str) -> list[dict]:
        columns = self.random.sample(schema_of(table).names[1:], 8) + ["id", "colour"]
        self.random.shuffle(columns)
        header = self.pick(
            [",".join(columns), "﻿" + ",".join(f'"{column}"' for column in columns)]
        )
        lines = []
        for _ in range(30):
            row = self.row(table, self.pick([None, 3, *range(100, 120)]))
            fields = [
                "" if row.get(column) is None else str(row[column]).replace("\n", " ")
                for column in columns
            ]
            if self.sometimes(0.2):
                fields[self.random.randrange(len(fields))] = self.pick(
                    [" ", " 7 ", "1.5E+3", "１２", "2022/13/2 9:05"]
                )
            line = ",".join(fields)
            lines.append(
                self.pick(
                    [line] * 12
                    + ["", " ", ",,,", f"{line},,", f"{line},x", ",".join(fields[:7])]
                )
            )
        return make_file_line_rows(f"export/{table}/{file_stem}.csv", header, *lines)

    def order_line(self) -> str:
        fields = {
            "id": self.pick(
                ["1", "2", "3", "4", "4", "5", "6", "null", '"7"', "8.0", str(2**63)]
            ),
            "timestamp": self.pick(
                [
                    '"2023-06-02T09:05.00Z"',
                    '"2023-02-30T09:05.00Z"',
                    '"2023-06-03"',
                    "null",
                ]
            ),
            "category": self.pick(['"tools"', '"Tools"', '" tools"', "null"]),
            "areaName": self.pick(['"岚汐"', "null"]),
            "money": self.pick(
                [
                    '"12.5"',
                    "12.50",
                    "7",
                    '"-3"',
                    '"1.234"',
                    '"free"',
                    "123456789.10",
                    "null",
                ]
            ),
            "gift": '{"wrap":true}',
        }
        line = (
            "{"
            + ",".join(
                f'"{name}":{text}'
                for name, text in fields.items()
                if self.sometimes(0.92)
            )
            + "}"
        )
        return self.pick([line] * 12 + ["", line[:20], f"{line}}}", f"[{line}]"])


def write_dirty_folder(folder: Path, seed: int = 7) -> str:
    generator = DirtyDataGenerator(seed)
    large_tables = (
        "tbl_transport_record",
        "tbl_express_bill",
        "tbl_waybill",
        "tbl_consumer_sender_info",
        "tbl_route",
    )
    row_counts = {**dict.fromkeys(large_tables, 140), "tbl_codes": 60}
    tables = {
        table: [
            generator.row(table, row_id) for row_id in range(row_counts.get(table, 30))
        ]
        for table in SNAPSHOT_TABLES
    }
    export_tables = ("tbl_express_package", "tbl_customer")
    lines = [
        line
        for table in export_tables
        for stem in ("000000", "000001")
        for line in generator.export_file(table, stem)
    ]
    lines += make_file_line_rows("export/tbl_waybill/000000.csv", "id,cdt")
    lines += make_file_line_rows(
        "export/tbl_areas/000000.csv", "id,name,lng", "1,North,1.5", "2,,"
    )
    lines += make_file_line_rows("export/tbl_unheard_of/000000.csv", "id", "1")
    lines += make_file_line_rows("export/tbl_customer/headless.csv", "id", "1")[1:]
    orders = [generator.order_line() for _ in range(80)]
    lines += make_file_line_rows("orders/000000.json", *orders) + make_file_line_rows(
        "orders/000001.json", *orders[:20]
    )
    users = [
        {
            "id": user_id,
            "name": generator.pick([None, *TEXTS]),
            "age": age,
            "gender": generator.pick(["男", "女", " 男", "", None]),
        }
        for user_id, age in zip(
            [-1, 50, 51, 99, 100, 499, 500, 2**40],
            [19, 20, 24, 25, None, 40, -1, 2**31 - 1],
        )
    ]
    texts = [
        None,
        "",
        " \x01 ",
        "\x01a b\x01 c\x01",
        "a\x0bA\fa,\r\n　a b",
        *TEXTS,
        *TEXTS,
    ]
    return write_data_folder(
        folder,
        **tables,
        cdc_messages=make_message_rows(generator.messages(600)),
        migration_messages=make_message_rows(generator.messages(60), first=10_000),
        file_lines=lines,
        app_users=users,
        documents=[
            {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)
        ],
    )
