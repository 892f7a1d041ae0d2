"""Factories for the synthetic rows used in tests with manually calculated results."""

from decimal import Decimal

from tests.support import serialize_json, parse_timestamp


def decimals(*values):
    return tuple(None if value is None else Decimal(str(value)) for value in values)


def person(number, **overrides):
    return {"id": number, "firstname": "Ada", "lastname": f"Test{number}", **overrides}


def punch(person_id, kind, time, **overrides):
    row = {
        "person_id": person_id,
        "type": kind,
        "time": parse_timestamp(time),
        "ip_address": "192.0.2.1",
    }
    return row | overrides


def break_punches(person_id, *times):
    """Build alternating LEAVE and ARRIVE break punches at the given times."""
    kinds = ("LEAVE", "ARRIVE") * len(times)
    return [
        punch(person_id, kind, time, is_break=True) for kind, time in zip(kinds, times)
    ]


def generated_punch(person_id, kind, time, created="20:00"):
    audit_fields = {
        "ip_address": None,
        "created_at": parse_timestamp(created),
        "updated_at": parse_timestamp(created),
    }
    return punch(person_id, kind, time, **audit_fields)


def request(person_id, start="14:00", end="18:00", **attributes):
    """Build an overtime request whose FILL_TASK step ran at 20:00."""
    overtime_period = {
        "overtime_from": str(parse_timestamp(start)),
        "overtime_to": str(parse_timestamp(end)),
    }
    return {
        "process_definition_id": 190,
        "entity_id": person_id,
        "created_at": parse_timestamp("08:00"),
        "free_attributes": serialize_json(overtime_period, **attributes),
        "steps": [
            {
                "type": "FILL_TASK",
                "started_at": parse_timestamp("20:00"),
                "finished_at": parse_timestamp("20:00"),
            }
        ],
    }


def work(person_id, start, minutes=None, standard=None, quantity=1, **overrides):
    measures = zip(
        ("worker_minutes", "standard_minutes", "quantity"),
        decimals(minutes, standard, quantity),
    )
    row = {
        "kind": "WORK",
        "person_id": person_id,
        "started_at": parse_timestamp(start),
        "deleted": False,
    }
    return row | dict(measures) | overrides


def activity(person_id, start, end, **overrides):
    return work(
        person_id, start, kind="ACTIVITY", finished_at=parse_timestamp(end), **overrides
    )


def entry(number, kind, code=None, name=None, **overrides):
    return {
        "id": number,
        "kind": kind,
        "code": code,
        "name": serialize_json({"2": name}),
        **overrides,
    }


def rate(number, value, start, end=None):
    validity_period = {
        "valid_from": parse_timestamp(start),
        "valid_to": end and parse_timestamp(end),
    }
    return entry(number, "RATE", "EUR", imported_rate=Decimal(value), **validity_period)


def posting(account_id, debit=None, credit=None, time="12:00", **overrides):
    amounts = dict(zip(("debit_amount", "credit_amount"), decimals(debit, credit)))
    row = {
        "account_id": account_id,
        "cost_center_id": 1,
        "time": parse_timestamp(time),
        "deleted": False,
    }
    return row | amounts | overrides


def order(number, created="2026-01-01", **attributes):
    """Build an order with one non-deleted item whose ID is 100 times the order ID."""
    return {
        "id": number,
        "created_at": created and parse_timestamp(created),
        "order_items": [{"id": number * 100, "deleted": False}],
        "free_attributes": serialize_json(attributes),
    }


def batch(number, made_from=(), **overrides):
    used_batches = [
        {"used_batch_id": batch_id, "deleted": False} for batch_id in made_from
    ]
    row = {
        "id": number,
        "number": f"D{number}",
        "production_batch": True,
        "used_batches": used_batches,
    }
    return row | overrides


def match(used_supply_id, using_supply_id=None, demand=None, is_batch=True):
    return {
        "used_supply_id": used_supply_id,
        "using_supply_id": using_supply_id,
        "demand_id": demand,
        "is_batch": is_batch,
    }


def move(number, position, quantity, time="2026-01-10", document=1, **overrides):
    return {
        "id": number,
        "stock_document_id": document,
        "document_type": "TRANSFER",
        "goods_id": 1,
        "position": position,
        "quantity": Decimal(str(quantity)),
        "moved_at": parse_timestamp(time),
    } | overrides
