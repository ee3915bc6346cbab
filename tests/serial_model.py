"""Brute-force serial models (plain Python, one request at a time) of the order-dependent jobs."""
import hmac, hashlib, datetime, re
import duckdb

WS = "\t\n\x0b\x0c\r \x85\xa0 " + "".join(chr(c) for c in range(0x2000, 0x200b)) + "    　"

def utrim(s): return s.strip(WS)

def verify(qr, scanned_at, key=b"synthetic-scan-key-0000", life=300):
    parts = utrim(qr).split("|", 4)
    if len(parts) < 5: return None, None, "bad_format"
    u = parts[0]
    if not re.fullmatch(r"[0-9]+", u) or int(u) > 2**64 - 1: return None, None, "bad_user_id"
    uid = int(u) if int(u) < 2**63 else None
    t = parts[3]
    if not re.fullmatch(r"[+-]?[0-9]+", t) or not (-2**63 <= int(t) < 2**63): return uid, None, "bad_timestamp"
    T = int(t)
    msg = f"{int(u)}|{parts[1]}|{parts[2]}|{T}".encode()
    if parts[4] != hmac.new(key, msg, hashlib.sha256).hexdigest(): return uid, T, "bad_signature"
    unix = int((scanned_at - datetime.datetime(1970, 1, 1)).total_seconds() // 1) - 8 * 3600
    if unix - T > life: return uid, T, "expired"
    return uid, T, "valid"

def load(d):
    con = duckdb.connect()
    q = lambda s: con.execute(s).fetchall()
    return con, q

def activity_serial(d):
    con, q = load(d)
    scans = q(f"select distinct seq, scanned_at, qr_data, item_id from '{d}/scan_requests.parquet' where endpoint='activity' order by seq")
    staff = {r[0] for r in q(f"select id from '{d}/staff.parquet' where deleted_at is null")}
    acts = {r[0]: (r[1], r[2]) for r in q(f"select id, points, is_active from '{d}/campaign_activities.parquet' where deleted_at is null")}
    cap_rows = q(f"select value from '{d}/app_settings.parquet' where config_key='activity_points_limit'")
    cap = int(cap_rows[0][0]) if cap_rows and re.fullmatch(r"[+-]?[0-9]+", cap_rows[0][0]) else 0
    earned = {r[0]: r[1] for r in q(f"select user_id, sum(points) from '{d}/points_ledger.parquet' where status='success' and type='activity' group by 1")}
    out = {}
    for seq, ts, qr, item in scans:
        uid, T, o = verify(qr, ts)
        pts = 0
        if o == "valid":
            if uid not in staff: o = "user_not_found"
            elif item not in acts: o = "item_not_found"
            elif not acts[item][1]: o = "item_inactive"
            else:
                a = acts[item][0]; e = earned.get(uid, 0)
                if cap > 0 and e + a > cap: o = "over_cap"
                else:
                    o = "awarded"; pts = a; earned[uid] = e + a
        out[seq] = (uid, o, pts)
    return out

def redeem_serial(d):
    con, q = load(d)
    scans = q(f"select distinct seq, scanned_at, qr_data, item_id from '{d}/scan_requests.parquet' where endpoint='redeem' order by seq")
    staff = {r[0] for r in q(f"select id from '{d}/staff.parquet' where deleted_at is null")}
    prods = {r[0]: [r[1], r[2], r[3]] for r in q(f"select id, points, stock, is_active from '{d}/reward_products.parquet' where deleted_at is null")}
    quiz = {r[0]: (20 if r[1] >= 5 else 0) for r in q(f"select user_id, count(*) from '{d}/quiz_scores.parquet' where deleted_at is null and score=100 group by 1")}
    net = {r[0]: r[1] for r in q(f"select user_id, sum(case when type in ('activity','initial') then points when type='redeem' then -points else 0 end) from '{d}/points_ledger.parquet' where status='success' group by 1")}
    bal = {u: quiz.get(u, 0) + net.get(u, 0) for u in staff}
    out = {}
    for seq, ts, qr, item in scans:
        uid, T, o = verify(qr, ts)
        req = av = None
        if o == "valid":
            if uid not in staff: o = "user_not_found"
            elif item not in prods: o = "item_not_found"
            elif not prods[item][2]: o = "item_inactive"
            elif prods[item][1] <= 0: o = "out_of_stock"
            else:
                price = prods[item][0]; b = bal[uid]; req, av = price, b
                if b < price: o = "insufficient_points"
                else:
                    o = "redeemed"; bal[uid] = b - price; prods[item][1] -= 1
        out[seq] = (uid, item, o, req, av)
    return out

def stage_marks_serial(d, auto_only=False):
    con, q = load(d)
    staff = q(f"select id, employee_id, deleted_at from '{d}/staff.parquet'")
    live_id = {r[0] for r in staff if r[2] is None}
    by_emp = {}
    for r in staff:
        if r[2] is None:
            by_emp.setdefault(r[1].lower(), []).append(r[0])
    scores = q(f"select id, user_id, quiz_index, score from '{d}/quiz_scores.parquet' where deleted_at is null order by id")
    target = {}
    passing = {}
    for sid, u, qi, sc in scores:
        target.setdefault((u, qi), [sid, sc])
        if sc == 100: passing[u] = passing.get(u, 0) + 1
    holders = {r[0] for r in q(f"select distinct user_id from '{d}/points_ledger.parquet' where type='quiz' and status='success'")}
    out = {}
    for seq, src, uid, emp, qi, passed in q(f"select seq, source, user_id, employee_id, quiz_index, passed from '{d}/stage_marks.parquet' order by seq"):
        if auto_only and src != "auto": continue
        if qi is None or qi < 1 or qi > 5: out[seq] = ("bad_stage", False); continue
        if src == "auto":
            u = uid if uid in live_id else None
        else:
            cands = by_emp.get((emp or "").lower()) if emp is not None else None
            u = min(cands) if cands else None
        if u is None: out[seq] = ("user_not_found", False); continue
        t = target.get((u, qi))
        before = t[1] if t else None
        new = 100 if (src == "auto" or passed) else 0
        if t is None:
            target[(u, qi)] = [None, new]
        else:
            t[1] = new
        if (before == 100) != (new == 100):
            passing[u] = passing.get(u, 0) + (1 if new == 100 else -1)
        if src == "auto": o = "already_passed" if before == 100 else "passed"
        else: o = "set_pass" if passed else "set_fail"
        g = False
        if (src == "auto" or passed) and passing.get(u, 0) >= 5 and u not in holders:
            holders.add(u); g = True
        out[seq] = (o, g)
    return out


HEADERS = {"工号", "employee_id", "EmployeeID"}


def decode(data):
    label = "utf-8"
    if data.startswith(b"\xef\xbb\xbf"):
        data, label = data[3:], "utf-8-bom"
    try:
        return data.decode("utf-8"), label
    except UnicodeDecodeError:
        return data.decode("gbk", errors="replace"), "gbk"


def records(text):
    import csv, io
    return [r for r in csv.reader(io.StringIO(text, newline="")) if r]


def roster_serial(d):
    con, q = load(d)
    files = q(f"select path, content from '{d}/upload_files.parquet' where kind='roster' order by uploaded_at, path")
    staff = {}
    for sid, emp, deleted in q(f"select id, employee_id, deleted_at from '{d}/staff.parquet'"):
        k = emp.lower()
        staff[k] = staff.get(k, False) or deleted is None
    out = {}
    for path, content in files:
        text, enc = decode(bytes(content))
        recs = records(text)
        width = len(recs[0]) if recs else 0
        for i, r in enumerate(recs, start=1):
            if i == 1 and utrim(r[0]) in HEADERS:
                continue
            emp = utrim(r[0]) if len(r) > 0 else None
            name = utrim(r[1]) if len(r) > 1 else None
            if len(r) != width: o = "ragged"
            elif len(r) < 2: o = "short"
            elif emp == "" or name == "": o = "empty"
            else:
                k = emp.lower()
                if k not in staff: o = "inserted"
                elif staff[k]: o = "renamed"
                else: o = "recreated"
                staff[k] = True
            out[(path, i)] = (enc, emp, name, o)
    return out


def pass_list_serial(d):
    con, q = load(d)
    files = q(f"select path, stage, content from '{d}/upload_files.parquet' where kind='pass_list' order by uploaded_at, path")
    live = {}
    for sid, emp in q(f"select id, employee_id from '{d}/staff.parquet' where deleted_at is null order by id"):
        live.setdefault(emp.lower(), sid)
    target, passing = {}, {}
    for sid, u, qi, sc in q(f"select id, user_id, quiz_index, score from '{d}/quiz_scores.parquet' where deleted_at is null order by id"):
        target.setdefault((u, qi), sc)
        if sc == 100: passing[u] = passing.get(u, 0) + 1
    holders = {r[0] for r in q(f"select distinct user_id from '{d}/points_ledger.parquet' where type='quiz' and status='success'")}
    out = {}
    for path, stage, content in files:
        text, _ = decode(bytes(content))
        recs = records(text)
        width = len(recs[0]) if recs else 0
        ok = bad = granted = 0
        for i, r in enumerate(recs, start=1):
            if i == 1 and utrim(r[0]) in HEADERS:
                continue
            emp = utrim(r[0])
            u = live.get(emp.lower())
            if len(r) != width or stage is None or not 1 <= stage <= 5 or emp == "" or u is None:
                bad += 1
                continue
            ok += 1
            if target.get((u, stage)) != 100:
                target[(u, stage)] = 100
                passing[u] = passing.get(u, 0) + 1
            if passing.get(u, 0) >= 5 and u not in holders:
                holders.add(u)
                granted += 1
        out[path] = (ok, bad, granted)
    return out


def changes_serial(requests, people, products, activities):
    """Outcome and values afterwards of every request, and the final rows. Rows are dictionaries; tables are keyed by id."""
    tables = {"user": people, "product": products, "activity": activities}
    top = {t: max(rows, default=0) for t, rows in tables.items()}
    out = {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        rows, user, a = tables[r["target"]], r["target"] == "user", r["action"]
        key = r["user_id"] if user else r["item_id"]
        row = rows.get(key)
        if a == "create" and (user or not r["name"] or not r["points"]) or a == "update" and user and r["office"] == "":
            out[r["seq"]] = ("invalid", *[None] * 7)
            continue
        if a == "create":
            top[r["target"]] = key = top[r["target"]] + 1
            row = rows[key] = {"id": key, "name": r["name"], "points": r["points"], "stock": r["stock"] or 0, "deleted_at": None,
                               "is_active": r["is_active"] is not False, "sort_order": r["sort_order"] or 0,
                               "description": r["description"] or "", "image": r["image"] or ""}
        elif row is None or row["deleted_at"] is not None:
            out[r["seq"]] = ("not_found", *[None] * 7)
            continue
        elif a == "delete":
            row["deleted_at"] = r["requested_at"]
        elif user:
            row["name"] = row["name"] if r["name"] is None else r["name"]
            row["office"] = row["office"] if r["office"] is None else utrim(r["office"])
        else:
            row["stock"], row["sort_order"] = r["stock"] or 0, r["sort_order"] or 0
            row["points"] = r["points"] if (r["points"] or 0) > 0 else row["points"]
            row["is_active"] = row["is_active"] if r["is_active"] is None else r["is_active"]
            for c in ("name", "description", "image"):
                row[c] = r[c] or row.get(c)
        shown = (row["name"], row["office"], None, None, None, None) if user else (
            row["name"], None, row["points"], row["stock"] if r["target"] == "product" else None, row["is_active"], row["sort_order"])
        out[r["seq"]] = (a + "d" if a != "delete" else "deleted", key, *shown)
    return out


def inbox_serial(files, staff, scores, ledger):
    """Counts per file, live people and bonuses after all files in turn.

    ``staff`` has (id, employee_id, is live), ``scores`` live (id, user_id, stage, score) rows and
    ``ledger`` the holders of a bonus. New people have ids beyond the others.
    """
    live, gone, top = {}, set(), max((s[0] for s in staff), default=0)
    for i, emp, alive in sorted(staff):
        if alive:
            live.setdefault(emp.lower(), i)
        else:
            gone.add(emp.lower())
    target, passing, holders, names, out = {}, {}, set(ledger), {}, {}
    for _, u, stage, score in sorted(scores):
        target.setdefault((u, stage), score)
        passing[u] = passing.get(u, 0) + (score == 100)
    for path, _, kind, stage, content in sorted(files, key=lambda f: (f[1], f[0])):
        recs = records(decode(bytes(content))[0])
        ok = bad = granted = 0
        for i, r in enumerate(recs):
            if i == 0 and utrim(r[0]) in HEADERS:
                continue
            emp, name = utrim(r[0]), utrim(r[1]) if len(r) > 1 else ""
            k = emp.lower()
            if len(r) != len(recs[0]) or emp == "" or (name == "" if kind == "roster" else stage not in range(1, 6) or k not in live):
                bad += 1
                continue
            ok += 1
            if kind == "roster":
                if k not in live:
                    top += 1
                    live[k] = top
                names[k] = name
                continue
            u = live[k]
            if target.get((u, stage)) != 100:
                target[u, stage] = 100
                passing[u] = passing.get(u, 0) + 1
            if passing.get(u, 0) >= 5 and u not in holders:
                holders.add(u)
                granted += 1
        out[path] = (kind, ok, bad, granted)
    return out, live, names, holders
