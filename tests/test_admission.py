"""Scan verification and order-dependent admission against brute-force serial replays."""

from __future__ import annotations

import datetime
import random

import pytest
import serial_model as serial

# Signing key made up for these tests.
TEST_KEY = b"test-only-key"


def _serial_fold(rows, slack):
    out, s = {}, dict(slack)
    for k, seq, c in sorted(rows, key=lambda r: r[1]):
        before = s.get(k, 0)
        ok = c <= before
        if ok:
            s[k] = before - c
        out[seq] = (ok, before)
    return out


def _random_redemption_case(rng):
    """A small made-up campaign with contended stock: people, products and signed redemption scans."""
    people = [(u, f"E{u:03d}", f"P{u}") for u in range(1, 6)]
    products = [(p, rng.choice([-10, 0, 10, 20, 50]), rng.randint(0, 3)) for p in range(1, 4)]
    balances = {u: rng.choice([-20, 0, 15, 40, 100]) for u, _, _ in people}
    scans, seq = [], 0
    for _ in range(rng.randint(5, 25)):
        seq += rng.randint(1, 4)
        u = rng.randint(1, 5)
        scans.append((seq, u, rng.randint(1, 3)))
    return people, products, balances, scans


def _serial_redemptions(products, balances, scans):
    stock = {p: s for p, _, s in products}
    price = {p: c for p, c, _ in products}
    bal = dict(balances)
    out = {}
    for seq, u, p in sorted(scans):
        if stock[p] <= 0:
            out[seq] = ("out_of_stock", None, None)
        elif bal[u] < price[p]:
            out[seq] = ("insufficient_points", price[p], bal[u])
        else:
            out[seq] = ("redeemed", price[p], bal[u])
            bal[u] -= price[p]
            stock[p] -= 1
    return out


def test_numbers_with_a_line_break_are_refused(spark):
    from pointsmith.functions.text import is_unsigned_decimal, parse_signed_long, parse_unsigned_id
    from pyspark.sql import functions as F
    rows = spark.createDataFrame([("7\n",), ("7",), ("-7\n",)], "s string").select(
        is_unsigned_decimal(F.col("s")), parse_unsigned_id(F.col("s")), parse_signed_long(F.col("s"))).collect()
    assert [tuple(r) for r in rows] == [(False, None, None), (True, 7, 7), (False, None, None)]
