"""A small ledger of edge cases. All data, including the malformed CSV text, is synthetic.

It covers nulls, duplicates, ties, cycles and keys that need quoting, with a hot key holding a third of each table.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

ENTITIES = [
    "E1",
    "E2",
    "E3",
    "e1",
    " E2",
    "Total",
    "NA",
    "",
    None,
    "007",
    "7",
    'Öl, "Nord"',
    "#9",
    "a/b\nc",
]
PARTIES = [
    *(f"P{number}" for number in range(14)),
    *[
        "p1",
        "P2 ",
        " ",
        "Total",
        "",
        None,
        "047",
        "47",
        "x,y",
        'q"r',
        "back\\slash",
        "two\r\nlines",
        "控股",
        "控😀",
        "ｚ",
    ],
    *["w" * 130 + suffix for suffix in ("", "a", "b", "ab")],
]
STATUSES = ["ARAP"] * 5 + ["ACCR"] * 4 + ["PAID", "arap", "ARAP ", "", None]
RATINGS = [None, None, -1, -2, 0, 1, 2, 3, 10, 20]
TIERS = [None, 1, 2, 3, 10, -1]
TIMESTAMPS = [
    datetime(2024, 11, 30, 23, 59, 59, 999999),
    datetime(2024, 12, 1),
    datetime(2024, 12, 15, 12),
    datetime(2025, 1, 1),
    datetime(2025, 1, 2),
    datetime(2025, 3, 30, 2, 30),
    datetime(2025, 12, 31, 23),
]
PLAIN_NUMBERS = ["1", "2", "15", "-3"]
EDGE_CASE_NUMBERS = [
    " 12 ",
    "+7",
    "007",
    "3.0",
    ".5",
    "4e1",
    "1e999",
    "5,000",
    "1_0",
    "n/a",
    "",
    "9" * 20,
]
INVOICE_HEADER = [
    "invoice_id",
    "legal_entity",
    "counter_party",
    "rating",
    "status",
    "value",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def sample_skewed(choices):
        return choices[0] if rng.random() < 1 / 3 else rng.choice(choices)

    def make_invoice() -> tuple:
        value = rng.choice(
            [None, 0, 5, 5, -40, 2**40, *(rng.randrange(1, 200) for _ in range(14))]
        )
        return (
            sample_skewed(range(200)),
            sample_skewed(ENTITIES),
            sample_skewed(PARTIES),
            rng.choice(RATINGS),
            rng.choice(STATUSES),
            value,
        )

    def make_timestamps() -> tuple:
        event_time = rng.choice(TIMESTAMPS) - timedelta(
            days=rng.choice([0, 0, 0, 1, 2, 3])
        )
        return None if rng.random() < 0.1 else event_time, event_time + timedelta(
            hours=rng.choice([0, 1, -30, 1000])
        )

    def make_invoice_change(change_id: int) -> tuple:
        op = rng.choice(["insert"] * 4 + ["update"] * 3 + ["delete", "UPDATE"])
        fields = make_invoice()
        return (
            change_id,
            op,
            *(fields[:1] + (None,) * 5 if op == "delete" else fields),
            *make_timestamps(),
        )

    def make_bundle(bundle_id: int) -> tuple:
        invoices = (make_invoice() for _ in range(rng.randrange(6)))
        elements = [rng.choice([None, *[row[:2] + row[3:]] * 4]) for row in invoices]
        tier_list = rng.choice([None, [], [None, 2], [3, 1], [2]])
        return (
            bundle_id,
            sample_skewed(PARTIES),
            tier_list,
            None if rng.random() < 0.15 else elements,
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)
        return rows

    def make_field(column: str) -> str:
        if column in ("rating", "value", "tier"):
            return rng.choice(PLAIN_NUMBERS * 4 + EDGE_CASE_NUMBERS)
        return str(dict(zip(INVOICE_HEADER, make_invoice())).get(column, "note") or "")

    def format_line(fields: list[str], quote_all: bool) -> str:
        return ",".join(
            (
                '"' + text.replace('"', '""') + '"'
                if quote_all or set(text) & set(',"\r\n')
                else text
            )
            for text in fields
        )

    def make_csv_rows(
        name: str, header: list[str], n_records: int, quote_all: bool = False
    ) -> list[tuple]:
        lines = [format_line(header, quote_all)]
        for _ in range(n_records):
            fields = [make_field(column) for column in header]
            line = format_line(fields, quote_all)
            malformed_lines = [
                "",
                format_line(fields[:-1], quote_all),
                line + ",x",
                '"' + line,
                line + '"x',
                line + "\n",
                lines[0],
            ]
            lines.append(rng.choice(malformed_lines) if rng.random() < 0.2 else line)
        return [(name, line_no, text) for line_no, text in enumerate(lines, 1)]

    redelivered_rows = make_csv_rows("b.csv", INVOICE_HEADER[::-1], 20)
    invoice_csv = [
        *make_csv_rows("a.csv", INVOICE_HEADER, 120),
        *redelivered_rows,
        *(("b again.csv", line_no**4, text) for _, line_no, text in redelivered_rows),
        *(
            ("b_shuffled.csv", {2: 3, 3: 2}.get(line_no, line_no), text)
            for _, line_no, text in redelivered_rows
        ),
        *make_csv_rows(
            "c.csv", [*INVOICE_HEADER, "memo", "status", "memo"], 20, quote_all=True
        ),
        *make_csv_rows(
            "d.csv", [name for name in INVOICE_HEADER if name != "rating"], 15
        ),
        *make_csv_rows(
            "_é/e.csv", [name.replace("value", "Value") for name in INVOICE_HEADER], 10
        ),
        *make_csv_rows("marked.csv", ["\ufeffinvoice_id", *INVOICE_HEADER[1:]], 3),
        *make_csv_rows("header_only.csv", INVOICE_HEADER, 0),
        *make_csv_rows("one_column.csv", ["legal_entity"], 10),
        *make_csv_rows("no_line_one.csv", INVOICE_HEADER, 5)[1:],
        *[
            ("no_line_one.csv", 9, "E1"),
            ("bad_header.csv", 1, 'a"b'),
            ("bad_header.csv", 2, "1,E1,P1,1,ARAP,1"),
        ],
    ]
    tier_csv = [
        *make_csv_rows("t1.csv", ["counter_party", "tier"], 40),
        *make_csv_rows(
            "t2.csv", ["tier", "set_by", "counter_party"], 25, quote_all=True
        ),
        ("t1.csv", 50, ",4"),
        ("t1.csv", 51, "newcomer,4"),
    ]

    ownership_chain = ["P3", *(f"holding {number}" for number in range(9)), "P4"]
    parents = [None, "outsider", *filter(None, PARTIES), ""]
    non_null_parties = [party for party in PARTIES if party is not None]
    tier_parties = [
        "P0",
        "P4",
        "unused",
        *rng.sample(non_null_parties[5:], len(non_null_parties) // 2),
    ]
    return {
        "invoices": add_duplicates([make_invoice() for _ in range(500)]),
        "tiers": add_duplicates(
            [
                ("P4", 2),
                *((sample_skewed(tier_parties), rng.choice(TIERS)) for _ in range(40)),
            ]
        ),
        "invoice_csv": invoice_csv,
        "tier_csv": tier_csv,
        "invoice_bundles": [make_bundle(bundle_id) for bundle_id in range(40)],
        "invoice_changes": add_duplicates(
            [make_invoice_change(change_id) for change_id in range(300)]
        ),
        "tier_changes": add_duplicates(
            [
                (
                    change_id,
                    sample_skewed(non_null_parties),
                    rng.choice(TIERS),
                    *make_timestamps(),
                )
                for change_id in range(80)
            ]
        ),
        "party_links": add_duplicates(
            [
                *zip(ownership_chain, ownership_chain[1:]),
                *[("P5", "P6"), ("P6", "P7"), ("P7", "P5"), ("P8", "P7"), ("P9", "P9")],
                *(
                    (rng.choice(non_null_parties[10:]), sample_skewed(["P0", *parents]))
                    for _ in range(22)
                ),
            ]
        ),
        "entity_tree": [
            *[
                ("E1", "E2"),
                ("E2", "E3"),
                ("E3", "E1"),
                ("e1", "E2"),
                ("7", "e1"),
                ("007", "7"),
            ],
            *[
                ("Total", "Total"),
                ("NA", "Total"),
                ("", "unlisted owner"),
                ("holding", None),
                ("#9", "holding"),
            ],
        ],
    }
