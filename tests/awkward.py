"""Generate random edge-case source tables that satisfy only the declared ID constraints.

All data is synthetic. Values are sampled from small pools so that ties and boundary cases are
common. Any unconstrained column may be null, and one hot key holds a third of each table's rows.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

INT_MAX = 2**31 - 1
FIRST_ID = 2**40

AGES = [
    "20대",
    "20s",
    " 20-29 ",
    "30대\u3000",
    "２０대",
    "２0",
    "25",
    "100",
    "1990",
    "",
    "None",
]
AGES += ["Unknown", "unknown", "만 40세", "😀", "￥", 'say "a"\n']
GENDERS = [
    "F",
    "f\u00a0",
    "female",
    "fémale",
    "여",
    "\tm\u3000",
    "M",
    "Ｍ",
    "남성",
    "weiß",
    "",
]
SLOT_STATUSES = (
    ["SOLD_OUT"] * 6 + ["AVAILABLE"] * 3 + ["CLOSED", "sold_out", "SOLD_OUT "]
)
BOOKING_STATUSES = (
    ["SUCCESS"] * 8 + ["CANCELLED", "FAILED"] * 3 + ["PENDING", "SUCCÉSS", ""]
)
OFFSETS = [
    0,
    0,
    0.5,
    30,
    60,
    60.000001,
    120,
    1800,
    1800.5,
    3240,
    3600,
    3600.5,
    32400,
    90000,
]
NUMBERS = [
    "4",
    "12",
    "+6",
    "-3",
    "020",
    " 4 ",
    "4.0",
    ".5",
    "5.",
    "4e1",
    "1e999",
    "NaN",
    "4F",
]
NUMBERS += ["4명", "４", "", "\\N", "4294967296", "9223372036854775808", "4\n", "\v7\f"]
DUMP_DATES = [
    "2023-02-28",
    "2023-02-29",
    "2023-5-7",
    " 2023-02-14",
    "\\N",
    "2023-13-01",
]
DUMP_TIMES = [
    "18:30:00",
    "99:59:59",
    "18:60:00",
    "18:30",
    "2023-03-12 02:30:00",
    "\\N",
    "저녁",
]
DUMP_MOMENTS = [
    "2023-03-12 02:30:00",
    "2023-01-01 24:00:00",
    "2023-02-30 01:00:00",
    "\\N",
    "",
]


class _RowGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.venue_ids = [-3, *range(FIRST_ID, FIRST_ID + 11)]
        self.user_ids = [-1, 0, *range(FIRST_ID, FIRST_ID + 78)]
        self.slot_ids = list(range(FIRST_ID, FIRST_ID + 500))
        self.reservation_ids = list(range(FIRST_ID, FIRST_ID + 1500))

    def pick(self, values):
        return self.random.choice(values)

    def maybe(self, value):
        return None if self.random.random() < 0.06 else value

    def mostly_first(self, values, bias=1 / 3):
        return values[0] if self.random.random() < bias else self.pick(values)

    def link(self, ids):
        return self.maybe(self.mostly_first([*ids, 99]))

    def day(self):
        monday = date(2025, 7, 14) - timedelta(weeks=self.random.randrange(15))
        typical_date = monday + timedelta(days=self.pick([0, 0, 0, 1, 5]))
        return self.mostly_first(
            [typical_date, date(2024, 3, 10), date(2024, 5, 31)], 0.9
        )

    def moment(self):
        base_times = [
            (2025, 7, 1),
            (2025, 6, 30, 23, 30),
            (2025, 6, 30, 18),
            (2025, 7, 3, 9),
        ]
        base_times += [
            (2025, 6, 29),
            (2025, 4, 20, 12),
            (2025, 4, 2),
            (2024, 3, 10, 1, 30),
        ]
        return self.after(datetime(*self.pick(base_times)))

    def after(self, timestamp):
        return timestamp + timedelta(
            seconds=self.pick(OFFSETS) * self.pick([1, 1, 1, -1])
        )

    def nullable(self, **row):
        return {name: self.maybe(value) for name, value in row.items()}

    def venue(self):
        return self.nullable(
            venue_name="같은 이름",
            region=self.pick(["north", "North", ""]),
            category=self.pick(["한식", "bar"]),
            dining_minutes=self.pick([30, 60, 120, 0, -5, 3000]),
        )

    def user(self):
        tokens = ["", None, "KIOSK", "kiosk", *(f"t{i}" for i in range(90))]
        return self.nullable(
            age_group=self.pick(AGES),
            gender=self.pick(GENDERS),
            contact_keys=[self.pick(tokens) for _ in range(self.random.randrange(4))],
            created_at=self.moment(),
        )

    def slot(self):
        return self.nullable(
            venue_id=self.link(self.venue_ids),
            reservation_date=self.day(),
            reservation_time=self.mostly_first(
                [64800, 66600, 68400, 91800, 9000, 0, -1]
            ),
            max_capacity=self.mostly_first(
                [self.pick([3, 6, 8, 80]), 0, -1, INT_MAX], 0.8
            ),
            remaining_capacity=self.mostly_first(
                [self.pick([0, 1, 2, -1]), 57, -INT_MAX], 0.97
            ),
            status=self.pick(SLOT_STATUSES),
            created_at=self.moment(),
        )

    def reservation(self):
        return self.nullable(
            user_id=self.link(self.user_ids),
            slot_id=self.link(self.slot_ids),
            venue_id=self.link(self.venue_ids),
            reservation_date=self.day(),
            party_size=self.mostly_first(
                [self.pick([2, 2, 3, 4]), 0, -1, 120, INT_MAX], 0.9
            ),
            status=self.pick(BOOKING_STATUSES),
            channel=self.pick(["APP", "app", "WEB"]),
            rebooked_from=self.mostly_first(
                [None, 99, *self.reservation_ids[:40]], 0.1
            ),
            request_note=self.pick(["", 'a\t"b"\n🎂', "x" * 500]),
            created_at=self.moment(),
        )

    def stored(self, key_column, ids, row_factory):
        rows = [{key_column: row_id, **row_factory()} for row_id in ids]
        for row in rows:
            row["updated_at"] = self.maybe(
                self.after(row["created_at"] or self.moment())
            )
        return rows

    def delivered(self, messages):
        with_duplicates = messages + self.random.sample(messages, len(messages) // 8)
        return self.random.sample(with_duplicates, len(with_duplicates))

    def changes(self, key_column, ids, row_factory):
        changed_ids = [*ids[:90], *range(1, 30)]
        changes = []
        for change_id in range(FIRST_ID, FIRST_ID + 500):
            op = self.pick("IIIUUUUUDX")
            changed_at = self.moment()
            change = {
                "change_id": change_id,
                "op": op,
                key_column: self.mostly_first(changed_ids),
            }
            timestamps = {
                "changed_at": changed_at,
                "received_at": self.after(changed_at),
            }
            row = self.pick([{}, row_factory()]) if op == "D" else row_factory()
            changes.append({**change, **timestamps, **row})
        return self.delivered(changes)

    def payload(self):
        profile = self.nullable(
            age_group=self.mostly_first([*AGES, 20, True, [1, "a"]], 0.5),
            gender=self.mostly_first(GENDERS, 0.7),
            client={"gender": "nested"},
        )
        text = json.dumps(
            profile, ensure_ascii=self.pick([True, False]), indent=self.maybe(1)
        )
        malformed = [
            text[:-3],
            text + " x",
            text + text,
            f"[{text}]",
            "{'gender': 'F'}",
            "null",
            "",
        ]
        return self.maybe(self.mostly_first([text, "{}", *malformed], 0.75))

    def messages(self):
        return self.delivered(
            [
                {
                    "message_id": message_id,
                    "user_id": self.mostly_first([*self.user_ids[:40], 99]),
                    "saved_at": self.moment(),
                    "payload": self.payload(),
                }
                for message_id in range(FIRST_ID, FIRST_ID + 300)
            ]
        )

    def dump_line(self):
        statuses = ["SOLD_OUT", '"AVAILABLE', "", "\\N"]
        pools = [
            DUMP_DATES,
            DUMP_TIMES,
            NUMBERS,
            NUMBERS,
            statuses,
            DUMP_MOMENTS,
            DUMP_MOMENTS,
        ]
        line = "\t".join(self.mostly_first(pool, 0.7) for pool in pools)
        variants = [
            line,
            line + "\r",
            line + "\r\r",
            line + "\r\n",
            line + "\t",
            line[:22],
            "",
        ]
        return self.maybe(self.mostly_first(variants, 0.7))


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every source table, keyed by table name."""
    generator = _RowGenerator(seed)
    slots = generator.stored("slot_id", generator.slot_ids, generator.slot)
    slots[0].update(
        venue_id=-3,
        reservation_date=date(2025, 6, 2),
        reservation_time=64800,
        max_capacity=80,
    )
    return {
        "venues": [
            {"venue_id": venue_id, **generator.venue()}
            for venue_id in [*generator.venue_ids, 5]
        ],
        "users": [
            {"user_id": user_id, **generator.user()} for user_id in generator.user_ids
        ],
        "reservation_slots": slots,
        "reservations": generator.stored(
            "reservation_id", generator.reservation_ids, generator.reservation
        ),
        "slot_changes": generator.changes(
            "slot_id", generator.slot_ids, generator.slot
        ),
        "reservation_changes": generator.changes(
            "reservation_id", generator.reservation_ids, generator.reservation
        ),
        "profile_updates": generator.messages(),
        "slot_dump_lines": [
            {"venue_id": -3, "raw_line": generator.dump_line()} for _ in range(600)
        ],
        "holidays": [
            {"holiday_date": generator.day(), "holiday_name": None} for _ in range(8)
        ]
        * 2,
    }
