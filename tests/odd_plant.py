"""Synthetic data for a small plant, covering the edge cases that the schemas allow.

Values are sampled from short lists, so ties, duplicates, cycles and boundary cases are common,
and nearly every column contains some nulls.
"""

import json
import random
from datetime import date, timedelta
from decimal import Decimal
from itertools import count

from tests.support import serialize_json, parse_timestamp

LARGE_ID = 2**40
PEOPLE = [1] * 7 + [2, 2, 2, 3, 4, LARGE_ID, 99, *range(10, 18)]
IDLE_PERSON_ID = 20
BATCHES = range(1, 91)
GOODS = range(1, 41)
ORDERS = range(5, 25)
ITEMS = range(100, 140)
CENTERS = range(1, 9)
ACCOUNTS = range(11, 21)
DOCUMENT_TYPES = range(21, 25)
STAGE_GROUPS = range(31, 34)
STAGES = range(41, 46)

# The first date is the Central European DST transition, when clocks skip from 02:00 to 03:00.
DAYS = [
    parse_timestamp(day)
    for day in ("2026-03-29", "2026-03-30", "2025-12-31", "2026-12-15")
]
HOURS = [0, 2.5, 5.5, 6, 8, 8.25, 12, 14.5, 18, 23.5]
PERIOD_BOUNDARIES = [
    parse_timestamp(text)
    for text in (
        "2024-12-31 23:59:59.999999",
        "2025-01-01",
        "2025-06-15 08:00",
        "2026-01-01",
        "2026-02-01",
        "2026-03-29 02:30",
        "2026-07-01",
        "2026-09-06 12:00",
        "2026-11-15 12:00",
        "2026-12-01",
        "2026-12-31",
        "2026-12-31 09:00",
        "2027-01-01",
    )
]


class _RandomDataGenerator(random.Random):
    def pick(self, values, null=0.08):
        return None if self.random() < null else self.choice(values)

    def rarely(self, values, probability=0.12):
        return self.pick(values, null=1 - probability)

    def flag(self, probability=0.1):
        return self.pick([self.random() < probability], null=0.06)

    def some(self, factory, max_size=3):
        return self.pick(
            [[self.pick([factory()]) for _ in range(self.randint(0, max_size))]]
        )

    def time(self, null=0.04):
        timestamp = self.choice(DAYS) + timedelta(hours=self.choice(HOURS))
        return self.pick([timestamp] * 3 + [self.near(timestamp)], null)

    def near(self, timestamp, seconds=(-1.000001, -1, 0, 0.5, 1, 1.000001, 18, 90)):
        return timestamp and timestamp + timedelta(seconds=self.choice(seconds))

    def decimal(self, *texts, null=0.08):
        return self.pick([Decimal(text) for text in texts], null)

    def attributes(self, **choices):
        chosen = {
            key: self.pick(values)
            for key, values in choices.items()
            if self.random() < 0.85
        }
        return self.pick([serialize_json(chosen)] * 20 + ["[1]", '"text"'], null=0.04)

    def name(self, *texts):
        languages = self.sample(["2", "1", "cs", "cz", "en"], 3)
        return self.attributes(**{language: [*texts, ""] for language in languages})

    def with_ids(self, rows):
        ids = self.sample(range(LARGE_ID, LARGE_ID + len(rows)), len(rows))
        return [{**row, "id": row_id} for row_id, row in zip(ids, rows)]

    def with_repeats(self, rows):
        return rows + self.sample(rows, len(rows) // 10)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all twelve tables, each with its own RNG so changing one does not affect others."""
    factories = {
        "code_lists": _code_lists,
        "people": _people,
        "attendance_records": _punches,
        "work_records": _generate_work_records,
        "process_executions": lambda dice: dice.with_ids(
            dice.with_repeats(_generate_overtime(dice)[0])
        ),
        "accounting_documents": _documents,
        "accounting_moves": lambda dice: dice.with_repeats(_generate_postings(dice)),
        "goods": _goods,
        "sales_orders": _generate_orders,
        "batches": _batches,
        "supply_demand_matches": lambda dice: dice.with_repeats(
            _generate_matches(dice)
        ),
        "stock_moves": _stock_moves,
    }
    return {
        table: factory(_RandomDataGenerator(seed))
        for table, factory in factories.items()
    }


def _code_lists(dice):
    def make_entries(kind, ids, codes, names, **column_factories):
        return [
            {"id": entry_id, "kind": kind, "code": code, "name": name}
            | {column: factory() for column, factory in column_factories.items()}
            for entry_id, code, name in zip(ids, codes, names)
        ]

    def make_names(*texts):
        return [serialize_json({"2": text}) for text in texts]

    budgets = [
        0,
        "0",
        100,
        " 1200.505 ",
        "1e3",
        ".5",
        -50,
        "",
        "  ",
        "9,- approx",
        "\t1",
        True,
    ]
    budget_keys = [
        f"rozpocet_{year}_{code}"
        for year in (2025, 2026)
        for code in (510, 520, 999, 700)
    ]
    rates = [
        {
            "id": rate_id,
            "kind": "RATE",
            "code": dice.pick(["EUR", "EUR", "EUR", "USD", "eur"]),
            "valid_from": dice.pick([start]),
            "valid_to": dice.pick(
                [end, end, end, dice.choice(PERIOD_BOUNDARIES)], null=0.1
            ),
            "imported_rate": dice.decimal("0", "25", "24.123456", null=0.3),
            "fixed_rate": dice.decimal("0", "20", null=0.3),
        }
        for rate_id, (start, end) in enumerate(
            2 * list(zip(PERIOD_BOUNDARIES, PERIOD_BOUNDARIES[1:])), 100
        )
    ]
    return [
        *make_entries(
            "COST_CENTER",
            CENTERS,
            ["510", "510", " 520 ", "999", None, "700", "520", "800"],
            make_names(
                "510 Hala",
                None,
                "520–MONTÁŽ",
                "999 - Kvalita",
                "Servis",
                "Montaz",
                "520 Hala",
            )
            + ['{"en": "800 Store"}'],
        ),
        *make_entries(
            "ACCOUNT",
            ACCOUNTS,
            [
                "501100",
                "501100",
                "518",
                "5",
                "521100",
                "528",
                "648200",
                "346100",
                " 501",
                None,
            ],
            [dice.name("Materiál", "Služby") for _ in ACCOUNTS],
            free_attributes=lambda: dice.attributes(
                note=["any text"], **dict.fromkeys(budget_keys, budgets)
            ),
        ),
        *make_entries(
            "ACCOUNT",
            [60],
            ["599"],
            [None],
            free_attributes=lambda: serialize_json(rozpocet_2026_510=0),
        ),
        *make_entries(
            "DOCUMENT_TYPE",
            DOCUMENT_TYPES,
            "ABCD",
            make_names("FP", "interni", "INTERNÍ", None),
        ),
        *make_entries(
            "STAGE_GROUP",
            STAGE_GROUPS,
            "XYZ",
            [dice.name("Lakovna", "Hala") for _ in "XYZ"],
        ),
        *make_entries(
            "STAGE",
            STAGES,
            ["SAW", "", None, "SAW", "Other"],
            make_names(*"abcde"),
            parent_id=lambda: dice.pick([*STAGE_GROUPS, 1], null=0.3),
        ),
        *make_entries("ABSENCE_REASON", [50], ["RUSH"], make_names("Not overtime")),
        *make_entries(
            "OVERTIME_REASON",
            count(51),
            ["RUSH", "RUSH", "FIX", ""],
            [serialize_json({"2": "", "cs": "Spěch"}), *make_names("Second", ""), None],
        ),
        *rates,
    ]


def _people(dice):
    days = [
        date(2026, 1, 1),
        date(2026, 6, 1),
        date(2026, 12, 14),
        date(2026, 12, 15),
        date.max,
    ]

    def make_position():
        return {
            "name": dice.name("Svářeč"),
            "name_in_contract": dice.pick(["Welder"], null=0.3),
            "wage": dice.decimal("30000", "0.0001", null=0.2),
            "wage_variable_component1": dice.decimal("100.5", null=0.5),
            "wage_variable_component2": dice.decimal("-7", null=0.5),
        }

    def make_contract():
        return {
            "valid_from": dice.pick(days[:3], null=0.2),
            "valid_to": dice.pick(days, null=0.3),
            "deleted": dice.flag(),
            "job_positions": dice.some(make_position),
        }

    return [
        {
            "id": person_id,
            "firstname": None if person_id == 4 else dice.choice(["Ada", "Čeněk", ""]),
            "lastname": (
                None if person_id == 12 else dice.choice(["Nový", "nový", " Žák"])
            ),
            "cost_center_id": dice.pick([*CENTERS, 11]),
            "contracts": dice.some(make_contract),
        }
        for person_id in (1, 2, 3, 4, LARGE_ID, *range(10, 20))
    ]


def _punches(dice):
    _, generated_punches = _generate_overtime(dice)

    def make_punch():
        created_at = dice.pick([dice.time(), *PERIOD_BOUNDARIES])
        return {
            "person_id": dice.pick(PEOPLE, null=0.03),
            "type": dice.pick(["ARRIVE", "LEAVE"] * 8 + ["leave"], null=0.03),
            "time": dice.time(),
            "is_break": dice.flag(0.12),
            "ip_address": dice.pick(["192.0.2.1", ""], null=0.3),
            "created_at": created_at,
            "updated_at": dice.pick([dice.near(created_at)]),
        }

    breaks = [
        make_punch()
        | {"person_id": person_id, "type": punch_type, "time": time, "is_break": True}
        for person_id, seconds in (
            (2, 0),
            (3, 90.5),
            (LARGE_ID, 8000),
            (10, 90.5),
            (IDLE_PERSON_ID, 86_000),
        )
        for day in DAYS
        for punch_type, time in (("LEAVE", day), ("ARRIVE", dice.near(day, [seconds])))
    ]
    unmatched_arrivals = [
        make_punch() | {"person_id": 18 + n % 2, "type": "ARRIVE"} for n in range(12)
    ]
    punches = (
        [make_punch() for _ in range(220)]
        + breaks
        + unmatched_arrivals
        + generated_punches
    )
    return dice.with_ids(dice.with_repeats(punches))


def _generate_work_records(dice):
    def make_record():
        start = dice.pick(
            [dice.time(), dice.time(), dice.choice(PERIOD_BOUNDARIES)], null=0
        )
        return {
            "kind": dice.choice(["WORK", "WORK", "EVIDENCE", "ACTIVITY"]),
            "person_id": dice.pick([*PEOPLE, 18]),
            "batch_id": dice.pick([1] * 40 + [*BATCHES, 999], null=0.3),
            "stage_id": dice.pick([*STAGES, 31]),
            "operation_id": dice.rarely([7]),
            "started_at": start,
            "finished_at": dice.pick(
                [dice.near(start, (-600, 0, 3, 18, 3600, 43_200, 200_000))]
            ),
            "created_at": dice.pick(
                [dice.near(start, (-60, 7200)), *PERIOD_BOUNDARIES[6:10]], null=0.2
            ),
            "quantity": dice.decimal("-1", "0", "1", "2", "2.5", "40"),
            "worker_minutes": dice.decimal(
                "-30", "0", "0.3", "0.05", "60", "60", "90.1234", "2000"
            ),
            "standard_minutes": dice.decimal("-0.05", "0", "30", "45.55"),
            "delivery_bill_id": dice.rarely([1], 0.05),
            "delivery_bill_package_id": dice.rarely([1], 0.05),
            "deleted": dice.flag(),
        }

    return dice.with_ids(dice.with_repeats([make_record() for _ in range(500)]))


def _generate_overtime(dice):
    """Return overtime requests and punches that may have been auto-generated from them."""
    invalid_timestamps = [
        "",
        " ",
        "after shift",
        "2026-02-30",
        "2026-03-29 24:00",
        "2026-03-29T10:00Z",
        2026,
    ]
    processes, generated_punches = [], []
    for _ in range(110):
        person_id = dice.pick([*PEOPLE, IDLE_PERSON_ID, IDLE_PERSON_ID])
        start, filled_at = dice.time(null=0), dice.choice(DAYS[:2])
        end = dice.near(start, (-3600, 0, 9000, 12_600, 21_600, 86_400))

        def make_timestamp_inputs(timestamp):
            formatted = [
                timestamp.isoformat(),
                f" {timestamp} ",
                f"{timestamp:%Y-%m-%d %H:%M}",
            ]
            return formatted * 6 + [
                str(timestamp.date()),
                dice.choice(invalid_timestamps),
                dice.choice(invalid_timestamps),
            ]

        def make_step():
            return {
                "type": dice.pick(["FILL_TASK", "AUTOMATIC_FILL_TASK", "APPROVAL"]),
                "started_at": dice.pick([filled_at], null=0.3),
                "finished_at": dice.pick([dice.near(filled_at)], null=0.3),
                "created_at": dice.pick([dice.near(filled_at)]),
                "updated_at": dice.pick([dice.near(filled_at)]),
            }

        processes.append(
            {
                "process_definition_id": dice.pick([190] * 15 + [191], null=0.03),
                "entity_id": person_id,
                "created_at": dice.time(null=0.1),
                "free_attributes": dice.attributes(
                    overtime_from=make_timestamp_inputs(start),
                    overtime_to=make_timestamp_inputs(end),
                    batch_number=[f" D{n} " for n in range(12)]
                    + ["D12", "d1", "D2\t", "", 7],
                    overtime_ordered_by=[" Foreman ", ""],
                    overtime_reason=["RUSH", "FIX", "rush", ""],
                    machine_serial_number=[" M9 ", " ", 5],
                ),
                "steps": dice.some(make_step),
            }
        )
        for punch_type, timestamp in (("ARRIVE", start), ("LEAVE", end)):
            created_at = dice.near(filled_at)
            generated_punches.append(
                {
                    "person_id": person_id,
                    "type": punch_type,
                    "time": timestamp,
                    "is_break": dice.flag(0.03),
                    "ip_address": dice.rarely([""]),
                    "created_at": created_at,
                    "updated_at": dice.near(created_at, (0, 0, 0, -1, 1)),
                }
            )
    return processes, generated_punches


def _documents(dice):
    return [
        {
            "id": document_id,
            "document_number": dice.pick(["F1", "F2", "f1"], null=0.2),
            "received_document_number": dice.pick(["Č-1", " č-1 ", "č-1\t", " "]),
            "accounting_document_type_id": dice.pick([21, 21, 21, *DOCUMENT_TYPES, 1]),
            "address_id": dice.pick([1, 2], null=0.2),
            "address_name": dice.pick([*"ABCDEFGHIJKLMNOabcŽ", ""], null=0.2),
            "company_id": dice.pick([1, 2], null=0.4),
            "company_name": dice.pick(["Firm"], null=0.5),
            "issue_date": dice.pick([date(2026, 1, 5)]),
            "due_date": dice.pick([date(2026, 2, 5)]),
            "deleted": dice.flag(),
        }
        for document_id in range(1, 71)
    ]


def _generate_postings(dice):
    texts = ['say "hi"', "back\\slash", " padded ", "two\nlines", "šroub, M8", ""]
    return [
        {
            "account_id": dice.pick([11, 11, 13, 13, *ACCOUNTS, 1]),
            "accounting_document_id": dice.pick(range(5, 75)),
            "cost_center_id": dice.pick([1, 1, 1, 1, *CENTERS, 11]),
            "time": dice.pick(PERIOD_BOUNDARIES),
            "text": dice.pick([dice.name(*texts), json.dumps({"2": "x"}, indent=1)]),
            "debit_amount": dice.decimal(
                "100", "100", "0.005", "1234.5678", "0", "-5", null=0.2
            ),
            "credit_amount": dice.decimal("100", "0", "-0.0001", null=0.6),
            "deleted": dice.flag(),
        }
        for _ in range(700)
    ]


def _goods(dice):
    def pick_nearby_id(goods_id):
        return dice.pick(
            [
                goods_id - 3,
                goods_id - 2,
                goods_id - 1,
                goods_id - 1,
                goods_id,
                goods_id + 2,
            ]
        )

    plans = [["7"], ["8", "7", "7"], [7, None, "9"], [["7"]], "7", [" 7"], []]
    return [
        {
            "id": goods_id,
            "code": dice.pick([f"G{goods_id}"]),
            "name": dice.name("Hřídel", "Shaft"),
            "workflow_id": dice.pick(
                [goods_id // 2, goods_id // 2, goods_id // 2, 1], null=0.15
            ),
            "free_attributes": dice.rarely([dice.attributes(PLAN=plans)], 0.4),
            "bom": dice.some(
                lambda: {
                    "part_goods_id": pick_nearby_id(goods_id),
                    "ignored": dice.flag(),
                },
                4,
            ),
            "operations": dice.some(
                lambda: {
                    "deleted": dice.flag(),
                    "component_ids": dice.some(lambda: pick_nearby_id(goods_id)),
                },
                2,
            ),
        }
        for goods_id in GOODS
    ]


def _generate_orders(dice):
    item_ids = iter(ITEMS)
    return [
        {
            "id": order_id,
            "created_at": dice.pick([_random_creation_time(dice)], null=0.12),
            "free_attributes": dice.attributes(
                PLAN_NO=["7", 7, "8", "9", " 7"],
                MACHINE_TYPE_TEXT=["Press", "", " "],
                JIRA_MACHINE_TYPE=["Lathe", ""],
                MACHINE_NO=["M1", " M1 ", "m1", "S1", "", " "],
                SN=[1, "2", " +3 ", "04", "5.0", "", " ", "see plate", str(2**63)],
            ),
            "order_items": [None]
            + [{"id": next(item_ids), "deleted": dice.flag(0.2)} for _ in "ab"],
        }
        for order_id in ORDERS
    ]


def _random_creation_time(dice):
    return parse_timestamp("2026-01-01") + timedelta(
        days=dice.choice([0, 90, 180, 180.00001, 270, 270.05, 360])
    )


def _batches(dice):
    serial_ids = count(1)

    def pick_nearby_id(batch_id):
        return dice.choice(
            [batch_id - 2, batch_id - 1, batch_id - 1, batch_id, batch_id + 1]
        )

    def make_serial_number():
        return {
            "id": next(serial_ids),
            "serial_number": dice.pick(["S1", " S1", "s1\t", "", "Ž"]),
        }

    return [
        {
            "id": batch_id,
            "number": dice.pick([f"D{batch_id % 85}"] * 9 + ["7", f" D{batch_id}"]),
            "goods_id": dice.pick([3] * 12 + [*GOODS, 41, 41]),
            "production_batch": dice.flag(0.8),
            "sales_order_item_id": dice.rarely([*ITEMS, 999], 0.25),
            "consuming_sales_order_ids": dice.rarely(
                [dice.some(lambda: dice.randint(3, 24))], 0.2
            ),
            "root_batch_id": dice.rarely([pick_nearby_id(batch_id)], 0.2),
            "repairing_batch_id": dice.rarely([pick_nearby_id(batch_id)]),
            "created_at": dice.pick([_random_creation_time(dice)]),
            "finished_at": dice.time(null=0.4),
            "used_batches": dice.some(
                lambda: {
                    "used_batch_id": dice.pick([pick_nearby_id(batch_id)]),
                    "deleted": dice.flag(),
                },
                2,
            ),
            "repair_batch_ids": dice.rarely(
                [dice.some(lambda: pick_nearby_id(batch_id))]
            ),
            "serial_numbers": dice.some(make_serial_number, 2),
        }
        for batch_id in BATCHES
        if batch_id % 17
    ]


def _generate_matches(dice):
    def make_match():
        used_id = dice.randint(-6, 45)
        return {
            "used_supply_id": dice.pick([used_id], null=0.03),
            "using_supply_id": dice.pick(
                [used_id - 1, used_id + 1, used_id + 2, -(used_id % 7)], null=0.2
            ),
            "demand_id": dice.rarely([*ITEMS, 999], 0.3),
            "is_batch": dice.flag(0.7),
        }

    return [make_match() for _ in range(120)]


def _stock_moves(dice):
    moves = []
    for _ in range(300):
        shared_fields = {
            "stock_document_id": dice.pick(range(1, 40), null=0.03),
            "document_type": dice.pick(
                ["TRANSFER"] * 12 + ["ISSUE", "transfer"], null=0.03
            ),
            "stock_id": dice.pick([1, 1, 2], null=0.2),
            "goods_id": dice.pick([1, 1, 2, 3]),
            "batch_id": dice.pick([1, 17], null=0.5),
            "reserving_batch_id": dice.rarely([1]),
        }
        moved_at = dice.choice(PERIOD_BOUNDARIES)
        leg_quantities = [
            ["-5", "5"],
            ["-5", "-5", "4", "6"],
            ["-1", "1.000001"],
            ["-1", "1.0000009"],
            ["0"],
        ]
        moves += [
            shared_fields
            | {
                "position": dice.pick(
                    ["A", " A ", "a", "B", "B\t", "C"] * 4 + [" "], null=0.02
                ),
                "quantity": dice.decimal(quantity, null=0.02),
                "moved_at": dice.pick(
                    [moved_at] * 4 + [dice.choice(PERIOD_BOUNDARIES)], null=0.02
                ),
                "cancelled_quantity": dice.rarely([Decimal(0), Decimal(0), Decimal(1)]),
            }
            for quantity in dice.choice(leg_quantities[:2] + leg_quantities)
        ]
    moves = dice.with_ids(moves)
    for reversal_id in range(1, 41):
        original = dice.choice(moves[:25] + moves[-10:])
        moves.append(
            original
            | {
                "id": reversal_id,
                "quantity": original["quantity"]
                and -original["quantity"] * dice.choice([1, 1, 2]),
                "moved_at": dice.pick(PERIOD_BOUNDARIES),
                "cancelled_stock_move_id": dice.choice(
                    [original["id"]] * 8 + [reversal_id, 999]
                ),
            }
        )
    return moves
