"""Generate a small edge-case dataset. All rows, including the corrupt text, are synthetic.

The data is skewed: one product, customer, fleet, territory and position each account for about a
third of their table.
"""

import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

PRODUCTS = ["10", "9", "010", "10 ", "70B", "70b", "A&B", "A&C", "", "é", "é", "～"]
PRODUCTS += ["\U0001f381", "%s", *(f"P{number}" for number in range(20))]
COUNTRIES = [
    "Velmora",
    "Velmora",
    "Velmora",
    "velmora",
    "Velmora ",
    "",
    "a/b=c",
    "Côte",
    "007",
]
FILE_NAMES = ["b 1.txt", "B+1.txt", "_a%41.txt", "é.txt", "007", "～", "\U0001f381"]

INVALID_INTEGERS = [
    "",
    " 6",
    "6 ",
    "2.5",
    "n/a",
    "1e2",
    "99999999999",
    "9" * 20,
    "٣",
    "6 ",
    "-",
]
EDGE_CASE_INTEGERS = ["+4", "007", "-0", "0" * 30 + "7", "2147483647", "-2147483648"]
EDGE_CASE_TIMESTAMPS = [
    "2025-02-30 10:00:00",
    "2025-01-01 24:00:00",
    "2025-01-01",
    "2025-1-1 1:00:00",
    "",
]
EDGE_CASE_TIMESTAMPS += [
    "2025-01-01T10:00:00",
    "2025-09-28 02:30:00",
    "2025-01-01 10:00:60",
]
EDGE_CASE_DECIMALS = ["1.", ".5", "+1e-2", "1E3", " 1.5", "1f", "0x1p3"]
EDGE_CASE_DECIMALS += ["NaN", "-Infinity", "1e999", ".", ""]
INVALID_COORDS = [None, [], [1.0], [1.0] * 9]
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]

_COORDS_TYPE = pa.list_(pa.float64())
_COLUMN_TYPES = {
    "coords": _COORDS_TYPE,
    "embedding": pa.list_(pa.float32()),
    **dict.fromkeys(
        ["quantity", "plan_no", "label", "c_nationkey", "n_nationkey"], pa.int32()
    ),
}


class _RowGenerator(random.Random):
    def rarely(self, alternatives, default, probability=0.05):
        return self.choice(alternatives) if self.random() < probability else default

    def nullable(self, value):
        return self.rarely([None], value)

    def skewed(self, values):
        return self.rarely(values[:1], self.choice(values), 1 / 3)

    def moment(self):
        """Return an event timestamp (never in May) and the row's arrival date."""
        month = self.choice([1, 2, 3, 4, 6, 7, 12])
        event_ts = datetime(2025, month, 1) + timedelta(hours=self.randrange(28 * 24))
        return event_ts, event_ts.date() + timedelta(self.choice([0, 0, 0, 7, 8, 45]))

    def invoice_line(self):
        invoice_ts, received_on = self.moment()
        row = {
            "transaction_id": self.skewed([f"T{number}" for number in range(8)]),
            "product_id": self.skewed(PRODUCTS),
            "description": self.choice(['"OPEN QUOTE', "PLAIN ", ""]),
            "quantity": self.choice([1, 1, 2, 6, 0, -1, -6, 2**31 - 1]),
            "invoice_ts": invoice_ts,
            "unit_price": self.choice([0.0, 1.25]),
            "customer_id": self.skewed([2**40, *range(150)]),
            "country": self.choice(COUNTRIES),
        }
        row = {name: self.nullable(value) for name, value in row.items()}
        return row | {"received_on": received_on}

    def invoice_text(self):
        fields = [
            "" if value is None else str(value)
            for value in self.invoice_line().values()
        ][:8]
        for index, edge_cases in (
            (3, INVALID_INTEGERS + EDGE_CASE_INTEGERS),
            (4, EDGE_CASE_TIMESTAMPS),
            (5, EDGE_CASE_DECIMALS),
        ):
            fields[index] = self.rarely(edge_cases, fields[index], 0.2)
        fields[6] = self.rarely(INVALID_INTEGERS + EDGE_CASE_INTEGERS, fields[6], 0.2)
        line = ",".join(fields)
        return self.rarely(
            ["", line[:12], line + ",extra", line.replace(",", ";"), "," * 7], line
        )

    def position(self, dimension):
        cluster_rng = random.Random(self.skewed(range(12)))
        center = [cluster_rng.randrange(-8, 8) / 2 for _ in range(dimension)]
        if self.random() < 1 / 3:
            return [self.choice([0.0, -0.0]) for _ in range(dimension)]
        step = self.choice([0.00625, 0.00625, 0.03125, 0.25])
        point = [value + step * self.randrange(-3, 4) for value in center]
        return self.rarely(
            [[self.choice([1e15, -3e4, 90.0]) + x for x in point]], point, 0.004
        )

    def coords(self, dimension):
        position = self.position(dimension)
        return self.rarely(
            [*INVALID_COORDS, *([*position[1:], value] for value in NON_FINITE_VALUES)],
            position,
        )

    def point_text(self, dimension):
        tokens = [
            self.rarely(EDGE_CASE_DECIMALS, repr(x), 0.02)
            for x in self.position(dimension)
        ]
        line = ",".join(tokens)
        edge_cases = [
            "",
            ",,",
            " ",
            line + ",,",
            line + ", ",
            " , ".join(tokens),
            line + ",1",
        ]
        return self.rarely([*edge_cases, "\t" + line, ",".join(["1.5"] * 3000)], line)

    def lines(self, count, make_line):
        file_names = sorted(self.skewed(FILE_NAMES) for _ in range(count))
        return [
            {
                "file_name": name,
                "line_no": index - file_names.index(name),
                "line": make_line(),
            }
            for index, name in enumerate(file_names)
        ]

    def points(self, count, dimension, make_extra_fields=dict):
        ids = self.sample(range(2**33, 2**33 + 3 * count), count)
        return [
            {"point_id": i, "coords": self.coords(dimension), **make_extra_fields()}
            for i in ids
        ]

    def pickup(self):
        picked_ts, received_on = self.moment()
        fleet_id = self.rarely(range(100, 130), self.skewed(range(6)))
        return {
            "fleet_id": self.nullable(fleet_id),
            "picked_ts": self.nullable(picked_ts),
            "received_on": received_on,
        }

    def site(self):
        weight = self.choice([0, 1, 1, 2, 3, 9, -4, None, self.rarely([2**33], 5)])
        territory_id = self.rarely(range(100, 120), self.skewed(range(5)))
        return {"weight": weight, "territory_id": self.nullable(territory_id)}

    def depots(self):
        plans = [1] * 7 + [2] * 2 + [3] + [4] * 50
        coords = [[self.randrange(-4, 4), self.randrange(-4, 4)] for _ in plans]
        coords[1] = coords[0]
        ids = self.sample(range(500), len(plans))
        return [
            {"depot_id": i, "plan_no": p, "coords": c}
            for i, p, c in zip(ids, plans, coords)
        ]

    def order_line(self):
        return {
            "l_orderkey": self.skewed(range(70)),
            "l_partkey": self.nullable(self.randrange(5, 15)),
            "l_quantity": self.choice([1.0, 2.0, 3.0, 0.0, -1.0, math.nan, None]),
            "l_returnflag": self.choice(["N", "A", "R", "r", None]),
        }


def write_edge_case_tables(folder):
    """Write all edge-case tables to ``folder`` as Parquet and return the folder."""
    gen = _RowGenerator(11)
    invoice_lines = [gen.invoice_line() for _ in range(2500)]
    tables = {
        "invoice_lines": invoice_lines + invoice_lines[:200],
        "invoice_text": gen.lines(1200, gen.invoice_text),
        "sensor_text": gen.lines(900, lambda: gen.point_text(7)),
        "location_text": gen.lines(900, lambda: gen.point_text(2)),
        "pickups": gen.points(3000, 2, gen.pickup),
        "sensor_points": gen.points(1200, 7),
        "demand_sites": gen.points(700, 2, gen.site),
        "depots": gen.depots(),
        "embeddings": [
            {"vec_id": i, "embedding": gen.coords(64), "label": gen.nullable(i % 4)}
            for i in range(120)
        ],
        "lineitem": [gen.order_line() for _ in range(900)],
        "orders": [
            {"o_orderkey": i, "o_custkey": gen.nullable(i % 33)} for i in range(60)
        ],
        "customer": [
            {"c_custkey": i, "c_nationkey": gen.nullable(i % 4)} for i in range(30)
        ],
        "nation": [{"n_nationkey": i, "n_name": f"NATION_{i}"} for i in range(3)],
    }
    for name, rows in tables.items():
        gen.shuffle(rows)
        columns = {
            key: pa.array([row[key] for row in rows], _COLUMN_TYPES.get(key))
            for key in rows[0]
        }
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return folder
