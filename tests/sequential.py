"""Brute-force models of the batch-change jobs: one request at a time, in Python.

They restate each rule in the most literal way, over small collected inputs,
so the set-based Spark jobs can be checked against them.
"""

from __future__ import annotations

import re
import unicodedata
from decimal import Decimal, InvalidOperation

SPACE = "[ \t\n\x0b\f\r]"

TABLE_STATUSES = ("available", "occupied", "reserved", "cleaning")
LINE_STATUSES = ("pending", "preparing", "ready", "served", "cancelled")
ORDER_STATUSES = ("open", "in_progress", "ready", "delivered", "paid", "cancelled")


def fold(s):
    if s is None:
        return None
    return "".join(ch for ch in unicodedata.normalize("NFD", s.lower()) if not unicodedata.combining(ch))


def blank(s):
    return s is not None and re.fullmatch(f"{SPACE}*", s) is not None


def lenient(s):
    if s is None:
        return None
    m = re.match(f"^{SPACE}*(-?[0-9]+)", s)
    return int(m.group(1)) if m else None


def by_seq(requests):
    return sorted(requests, key=lambda r: r["seq"])


def deactivate(state, requests, guard=None):
    rows = {r["id"]: dict(r) for r in state}
    outcomes = {}
    for q in by_seq(requests):
        row = rows.get(q["target_id"])
        if row is None:
            outcomes[q["seq"]] = "not_found"
        elif guard and guard(row):
            outcomes[q["seq"]] = guard(row)
        else:
            row["is_active"] = False
            row["updated_at"] = q["ts"]
            outcomes[q["seq"]] = "accepted"
    return rows, outcomes


def toggle(products, requests):
    rows = {r["id"]: dict(r) for r in products}
    for q in by_seq(requests):
        row = rows.get(q["target_id"])
        if row is not None:
            row["is_available"] = not bool(row["is_available"])
            row["updated_at"] = q["ts"]
    return rows


def set_stock(products, requests):
    rows = {r["id"]: dict(r) for r in products}
    for q in by_seq(requests):
        row = rows.get(q["target_id"])
        if row is None:
            continue
        changes = q["changes"] or {}
        new = {c: lenient(changes[c]) for c in ("stock", "min_stock") if c in changes}
        if any(v is not None and v < 0 for v in new.values()):
            continue
        row.update(new)
        row["updated_at"] = q["ts"]
    return rows


def rename(staff, requests):
    rows = {r["id"]: dict(r) for r in staff}
    for q in by_seq(requests):
        row = rows.get(q["target_id"])
        if row is None:
            continue
        name = (q["changes"] or {}).get("name")
        if name is not None and len(name) > 100:
            continue
        if name:
            row["name"] = name
            row["updated_at"] = q["ts"]
    return rows


def set_status(state, requests, key, allowed):
    rows = {r["id"]: dict(r) for r in state}
    outcomes = {}
    for q in by_seq(requests):
        row = rows.get(q[key])
        if row is None:
            outcomes[q["seq"]] = ("not_found", None)
        elif q["status"] not in allowed:
            outcomes[q["seq"]] = ("invalid_value", None)
        else:
            row["status"] = q["status"]
            row["updated_at"] = q["ts"]
            outcomes[q["seq"]] = ("accepted", q["status"])
    return rows, outcomes


def create(requests, invalid, key):
    seen, outcomes, next_id = set(), {}, 1
    for q in by_seq(requests):
        k = key(q) if key else None
        if invalid(q) or (k is not None and k in seen):
            outcomes[q["seq"]] = ("invalid_value", None)
        else:
            if k is not None:
                seen.add(k)
            outcomes[q["seq"]] = ("accepted", next_id)
            next_id += 1
    return outcomes


# ---------------------------------------------------------------- patches


def _cast(value, kind):
    if value is None:
        return True, None
    if kind == "str":
        return True, value
    if kind == "bool":
        return (value in ("true", "false")), value == "true"
    if kind == "int":
        try:
            return True, int(value.strip())
        except ValueError:
            return False, None
    if kind == "dec":
        try:
            return True, Decimal(value.strip()).quantize(Decimal("0.01"))
        except InvalidOperation:
            return False, None
    raise ValueError(kind)


def row_ok(table, row, categories=None):
    rules = {
        "dining_tables": dict(nn=("number",), enums={"status": TABLE_STATUSES},
                              lengths={"number": 10, "name": 50, "section": 50}),
        "menu_categories": dict(nn=("name",), blank=True, enums={},
                                lengths={"name": 50, "display_name": 100, "color": 7, "icon": 50}),
        "menu_products": dict(nn=("name", "price", "category_id"), blank=True, enums={},
                              lengths={"name": 150, "id_key": 50, "sku": 50, "image_url": 500}),
    }[table]
    if any(row[c] is None for c in rules["nn"]):
        return False
    if rules.get("blank") and blank(row["name"]):
        return False
    for c, allowed in rules["enums"].items():
        if row[c] is not None and row[c] not in allowed:
            return False
    for c, n in rules["lengths"].items():
        if row[c] is not None and len(row[c]) > n:
            return False
    if table == "menu_products":
        if row["price"] is not None and row["price"] < 0:
            return False
        if row["category_id"] not in categories:
            return False
    return True


def patch(table, state, requests, kinds, unique, categories=None):
    rows = {r["id"]: dict(r) for r in state}
    outcomes, set_by = {}, {}
    for q in by_seq(requests):
        row = rows.get(q["target_id"])
        if row is None:
            outcomes[q["seq"]] = "not_found"
            continue
        new = dict(row)
        ok = True
        for k, v in (q["changes"] or {}).items():
            if k not in kinds:
                continue
            good, typed = _cast(v, kinds[k])
            ok = ok and good
            new[k] = typed
        if not ok or not row_ok(table, new, categories):
            outcomes[q["seq"]] = "invalid_value"
            continue
        if unique in (q["changes"] or {}):
            set_by[row["id"]] = q["seq"]
        new["updated_at"] = q["ts"]
        rows[row["id"]] = new
        outcomes[q["seq"]] = "accepted"
    return rows, outcomes, set_by


# ---------------------------------------------------------------- orders and payments

CENT = Decimal("0.01")


def tax(subtotal, rate=Decimal("0.12")):
    from decimal import ROUND_HALF_UP

    return (subtotal * rate).quantize(CENT, rounding=ROUND_HALF_UP)


def live_subtotals(lines):
    sums = {}
    for line in lines:
        if line["status"] is not None and line["status"] != "cancelled":
            sums[line["order_id"]] = sums.get(line["order_id"], Decimal(0)) + line["subtotal"]
    return sums


def set_order_status(orders, requests):
    rows = {o["id"]: dict(o) for o in orders}
    out = {}
    for q in by_seq(requests):
        row = rows.get(q["target_id"])
        if row is None:
            out[q["seq"]] = ("not_found", None, None)
        elif q["status"] not in ORDER_STATUSES:
            out[q["seq"]] = ("invalid_value", None, None)
        else:
            row["status"] = q["status"]
            if q["status"] in ("paid", "cancelled"):
                row["closed_at"] = q["ts"]
            out[q["seq"]] = ("accepted", row["status"], row["closed_at"])
    return out


def add_items(orders, lines, products, requests, next_line_id):
    orders = {o["id"]: o for o in orders}
    products = {p["id"]: p for p in products}
    sums = live_subtotals(lines)
    out = {}
    for q in by_seq(requests):
        order = orders.get(q["order_id"])
        product = products.get(q["product_id"])
        if order is None:
            reason = "not_found"
        elif order["status"] in ("paid", "cancelled"):
            reason = "order_closed"
        elif product is None or product["is_available"] is False:
            reason = "product_unavailable"
        elif q["quantity"] is None or q["quantity"] < 1:
            reason = "invalid_value"
        else:
            reason = "accepted"
        if reason != "accepted":
            out[q["seq"]] = (reason, None, None, None, None)
            continue
        next_line_id += 1
        sub = sums.get(q["order_id"], Decimal(0)) + product["price"] * q["quantity"]
        sums[q["order_id"]] = sub
        out[q["seq"]] = ("accepted", next_line_id, sub, tax(sub), sub + tax(sub))
    return out


def remove_items(orders, lines, requests):
    orders = {o["id"]: o for o in orders}
    items = {line["id"]: dict(line) for line in lines}
    sums = live_subtotals(lines)
    out = {}
    for q in by_seq(requests):
        item = items.get(q["item_id"])
        if q["order_id"] not in orders or item is None or item["order_id"] != q["order_id"]:
            out[q["seq"]] = ("not_found", None, None, None)
            continue
        if item["status"] is not None and item["status"] != "cancelled":
            sums[q["order_id"]] = sums.get(q["order_id"], Decimal(0)) - item["subtotal"]
        item["status"] = "cancelled"
        sub = sums.get(q["order_id"], Decimal(0))
        out[q["seq"]] = ("accepted", sub, tax(sub), sub + tax(sub))
    return out


def settle(orders, requests, max_payment_id, n_payments):
    orders = {o["id"]: dict(o) for o in orders}
    out = {}
    for q in by_seq(requests):
        order = orders.get(q["order_id"])
        method = q["method"] if q["method"] is not None else "cash"
        if order is None:
            reason = "not_found"
        elif order["status"] == "paid":
            reason = "already_paid"
        elif order["status"] == "cancelled":
            reason = "order_cancelled"
        elif q["amount_paid"] is None or (order["total"] is not None and q["amount_paid"] < order["total"]):
            reason = "insufficient_amount"
        elif method not in ("cash", "card", "transfer", "mixed"):
            reason = "invalid_value"
        else:
            reason = "accepted"
        if reason != "accepted":
            out[q["seq"]] = (reason, None, None, None)
            continue
        order["status"] = "paid"
        max_payment_id += 1
        n_payments += 1
        number = f"PAY-{q['ts']:%Y%m%d}-{n_payments:04d}"
        change = None if order["total"] is None else q["amount_paid"] - order["total"]
        out[q["seq"]] = ("accepted", max_payment_id, number, change)
    return out


def refund(payments, orders, requests):
    payments = {p["id"]: dict(p) for p in payments}
    orders = {o["id"] for o in orders}
    out = {}
    for q in by_seq(requests):
        p = payments.get(q["payment_id"])
        if p is None:
            out[q["seq"]] = ("not_found", None, None)
        elif p["status"] != "completed":
            out[q["seq"]] = ("not_completed", p["order_id"], None)
        else:
            p["status"] = "refunded"
            out[q["seq"]] = ("accepted", p["order_id"], "open" if p["order_id"] in orders else None)
    return out


def create_orders(requests, products, tables, max_order_id, n_orders):
    products = {p["id"]: p for p in products}
    tables = {t["id"] for t in tables}
    out = {}
    for q in by_seq(requests):
        items = q["items"] or []
        table_id = q["table_id"] or None
        kind = q["type"] if q["type"] not in (None, "") else "dine_in"
        if not items:
            out[q["seq"]] = ("empty_order",)
            continue
        if any(i["product_id"] not in products or products[i["product_id"]]["is_available"] is False for i in items):
            out[q["seq"]] = ("product_unavailable",)
            continue
        if any(i["quantity"] is None or i["quantity"] < 1 for i in items) or kind not in (
            "dine_in", "takeout", "delivery"
        ) or (table_id is not None and table_id not in tables):
            out[q["seq"]] = ("invalid_value",)
            continue
        max_order_id += 1
        n_orders += 1
        sub = sum((products[i["product_id"]]["price"] * i["quantity"] for i in items), Decimal(0))
        out[q["seq"]] = ("accepted", max_order_id, f"ORD-{q['ts']:%Y%m%d}-{n_orders:04d}", sub, tax(sub), sub + tax(sub))
    return out


def stock_ledger(opening, movements):
    stock = dict(opening)
    out = {}
    for m in sorted(movements, key=lambda m: m["seq"]):
        p = m["product_id"]
        s = stock.get(p)
        if m["kind"] == "take":
            s = m["value"]
        elif s is not None and m["kind"] == "sale":
            s = max(0, s - m["quantity"])
        elif s is not None and m["kind"] == "return":
            s = s + m["quantity"]
        stock[p] = s
        out[(p, m["seq"])] = s
    return out


# ---------------------------------------------------------------- the whole replay


def replay(state, logs, counters, patch_kinds):
    """Apply every request of every log in seq order to ``state`` (dicts of rows by id).

    ``counters`` holds the largest order, line and payment ids and the
    numbers of existing orders and payments.  Returns the outcome per seq.
    """
    orders, lines, pays = state["orders"], state["lines"], state["payments"]
    products, tables, cats, staff = state["products"], state["tables"], state["categories"], state["staff"]
    c = dict(counters)
    out = {}

    def live_total(order_id):
        total = sum((ln["subtotal"] for ln in lines.values()
                     if ln["order_id"] == order_id and ln["status"] is not None and ln["status"] != "cancelled"), Decimal(0))
        o = orders[order_id]
        o["subtotal"], o["tax_amount"] = total, tax(total)
        o["total"] = total + tax(total)
        return total

    def sell(product_id, qty):
        p = products.get(product_id)
        if p is not None and p["stock"] is not None:
            p["stock"] = max(0, p["stock"] - qty)

    def free_table(order):
        if order["table_id"] is not None and order["table_id"] in tables:
            tables[order["table_id"]]["status"] = "available"

    events = sorted(((q["seq"], name, q) for name, rows in logs.items() for q in rows), key=lambda e: e[0])
    for seq, log, q in events:
        if log == "order_requests":
            items = q["items"] or []
            table_id = q["table_id"] or None
            kind = q["type"] if q["type"] not in (None, "") else "dine_in"
            if not items:
                out[seq] = "empty_order"
            elif any(i["product_id"] not in products or products[i["product_id"]]["is_available"] is False for i in items):
                out[seq] = "product_unavailable"
            elif any(i["quantity"] is None or i["quantity"] < 1 for i in items) or kind not in (
                "dine_in", "takeout", "delivery") or (table_id is not None and table_id not in tables):
                out[seq] = "invalid_value"
            else:
                out[seq] = "accepted"
                c["order_id"] += 1
                c["orders"] += 1
                oid = c["order_id"]
                orders[oid] = {"id": oid, "status": "open", "table_id": table_id, "closed_at": None, "total": None}
                for i in items:
                    c["line_id"] += 1
                    p = products[i["product_id"]]
                    lines[c["line_id"]] = {"id": c["line_id"], "order_id": oid, "product_id": p["id"], "quantity": i["quantity"],
                                           "subtotal": p["price"] * i["quantity"], "status": "pending"}
                    sell(p["id"], i["quantity"])
                live_total(oid)
                if table_id is not None:
                    tables[table_id]["status"] = "occupied"
        elif log == "line_requests" and q["kind"] == "add":
            o, p = orders.get(q["order_id"]), products.get(q["product_id"])
            if o is None:
                out[seq] = "not_found"
            elif o["status"] in ("paid", "cancelled"):
                out[seq] = "order_closed"
            elif p is None or p["is_available"] is False:
                out[seq] = "product_unavailable"
            elif q["quantity"] is None or q["quantity"] < 1:
                out[seq] = "invalid_value"
            else:
                out[seq] = "accepted"
                c["line_id"] += 1
                lines[c["line_id"]] = {"id": c["line_id"], "order_id": o["id"], "product_id": p["id"], "quantity": q["quantity"],
                                       "subtotal": p["price"] * q["quantity"], "status": "pending"}
                sell(p["id"], q["quantity"])
                live_total(o["id"])
        elif log == "line_requests" and q["kind"] == "remove":
            item = lines.get(q["item_id"])
            if q["order_id"] not in orders or item is None or item["order_id"] != q["order_id"]:
                out[seq] = "not_found"
            else:
                out[seq] = "accepted"
                item["status"] = "cancelled"
                p = products.get(item["product_id"])
                if p is not None and p["stock"] is not None:
                    p["stock"] += item["quantity"]
                live_total(q["order_id"])
        elif log == "line_requests":
            item = lines.get(q["item_id"])
            if item is None:
                out[seq] = "not_found"
            elif q["status"] not in LINE_STATUSES:
                out[seq] = "invalid_value"
            else:
                out[seq] = "accepted"
                item["status"] = q["status"]
        elif log == "status_requests" and q["target"] == "order":
            o = orders.get(q["target_id"])
            if o is None:
                out[seq] = "not_found"
            elif q["status"] not in ORDER_STATUSES:
                out[seq] = "invalid_value"
            else:
                out[seq] = "accepted"
                o["status"] = q["status"]
                if q["status"] in ("paid", "cancelled"):
                    o["closed_at"] = q["ts"]
                    free_table(o)
        elif log == "status_requests":
            tb = tables.get(q["target_id"])
            if tb is None:
                out[seq] = "not_found"
            elif q["status"] not in TABLE_STATUSES:
                out[seq] = "invalid_value"
            else:
                out[seq] = "accepted"
                tb["status"] = q["status"]
        elif log == "payment_requests" and q["kind"] == "pay":
            o = orders.get(q["order_id"])
            method = q["method"] if q["method"] is not None else "cash"
            if o is None:
                out[seq] = "not_found"
            elif o["status"] == "paid":
                out[seq] = "already_paid"
            elif o["status"] == "cancelled":
                out[seq] = "order_cancelled"
            elif q["amount_paid"] is None or (o["total"] is not None and q["amount_paid"] < o["total"]):
                out[seq] = "insufficient_amount"
            elif method not in ("cash", "card", "transfer", "mixed"):
                out[seq] = "invalid_value"
            else:
                out[seq] = "accepted"
                c["payment_id"] += 1
                c["payments"] += 1
                pays[c["payment_id"]] = {"id": c["payment_id"], "order_id": o["id"], "status": "completed"}
                o["status"], o["closed_at"] = "paid", q["ts"]
                free_table(o)
        elif log == "payment_requests":
            p = pays.get(q["payment_id"])
            if p is None:
                out[seq] = "not_found"
            elif p["status"] != "completed":
                out[seq] = "not_completed"
            else:
                out[seq] = "accepted"
                p["status"] = "refunded"
                if p["order_id"] in orders:
                    orders[p["order_id"]]["status"] = "open"
        else:
            target = {"table": tables, "category": cats, "product": products, "user": staff}[q["target"]]
            row = target.get(q["target_id"])
            changes = q["changes"] or {}
            if row is None:
                out[seq] = "not_found"
            elif q["kind"] == "deactivate":
                if q["target"] == "user" and row["role"] == "supervisor":
                    out[seq] = "is_supervisor"
                else:
                    out[seq] = "accepted"
                    row["is_active"] = False
            elif q["kind"] == "toggle_availability":
                out[seq] = "accepted"
                row["is_available"] = not bool(row["is_available"])
            elif q["kind"] == "set_stock":
                new = {k: lenient(changes[k]) for k in ("stock", "min_stock") if k in changes}
                if any(v is not None and v < 0 for v in new.values()):
                    out[seq] = "invalid_value"
                else:
                    out[seq] = "accepted"
                    row.update(new)
            elif q["kind"] == "rename":
                name = changes.get("name")
                if name is not None and len(name) > 100:
                    out[seq] = "invalid_value"
                else:
                    out[seq] = "accepted"
                    if name:
                        row["name"] = name
            else:
                table = {"table": "dining_tables", "category": "menu_categories", "product": "menu_products"}[q["target"]]
                new, ok = dict(row), True
                for k, v in changes.items():
                    if k in patch_kinds[table]:
                        good, typed = _cast(v, patch_kinds[table][k])
                        ok, new[k] = ok and good, typed
                if ok and row_ok(table, new, set(cats)):
                    out[seq] = "accepted"
                    row.update(new)
                else:
                    out[seq] = "invalid_value"
    return out
