"""Pure-Python reference implementation of the decoding rules, used to verify the Spark expressions."""

import json
import re
from datetime import datetime, timedelta
from decimal import Decimal

MALFORMED = object()


def parse_payload(payload: str):
    """Parse a JSON payload, reading floats as exact decimals. Return `MALFORMED` if it is invalid."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(payload, parse_float=Decimal, parse_constant=reject_constant)
    except ValueError:
        return MALFORMED


def field(value, name):
    return value.get(name) if isinstance(value, dict) else None


def get_row_image(root):
    return next(
        (
            field(root, image_key)
            for image_key in ("after", "before")
            if field(root, image_key) is not None
        ),
        root,
    )


def is_number(value) -> bool:
    return type(value) in (int, Decimal)


def as_id(value):
    if type(value) is int or (
        isinstance(value, str) and re.fullmatch(r"[+-]?[0-9]+", value)
    ):
        return int(value) if -(2**63) <= int(value) < 2**63 else None
    return None


def as_integer(value):
    if is_number(value) or (
        isinstance(value, str) and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", value)
    ):
        number = int(Decimal(value))
        return number if -(2**31) <= number < 2**31 else None
    return None if value is None else int(value is True)


def as_time(value):
    try:
        if is_number(value):
            return datetime(1970, 1, 1) + timedelta(milliseconds=int(value))
        if isinstance(value, str) and re.fullmatch(
            r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", value, re.ASCII
        ):
            return datetime(*map(int, re.split("[- :]", value)))
    except (OverflowError, ValueError):
        pass
    return None


def as_text(value):
    if isinstance(value, (dict, list)):
        return ""
    if isinstance(value, bool):
        return json.dumps(value)
    return None if value is None else str(value)


def decode_recharge(payload: str | None) -> str | tuple:
    """Decode a recharge payload into its op and column values, or return the rejection reason."""
    root = parse_payload(payload) if payload and payload.strip(" \t\r\n") else None
    if root is None:
        return "empty"
    if root is MALFORMED:
        return "malformed"
    image = get_row_image(root)
    if field(image, "user_id") is None:
        return "missing_key"
    if as_id(image["user_id"]) is None:
        return "bad_key"
    converters = {
        "id": as_id,
        "user_id": as_id,
        "price": as_integer,
        "action_time": as_time,
        "pay_method": as_integer,
        "remark": as_text,
    }
    op = as_text(field(root, "op"))
    return (
        "c" if op is None else op,
        *(convert(image.get(name)) for name, convert in converters.items()),
    )
