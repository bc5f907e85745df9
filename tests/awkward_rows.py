"""Small synthetic test tables covering edge cases: nulls, ties, duplicates, NaN, cycles and malformed text."""

NAN, INFINITY = float("nan"), float("inf")
EM_SPACE = "\N{EM SPACE}"
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

INSTALLS = [
    *[(1, "a", "2025-01-01", "search", "ios")] * 3,
    (2, "a", "2025-01-03", "social", "ios"),
    (3, "b", "2025-01-01", "organic", None),
    (13, "b", "2025-01-01", "organic", "ios"),
    (4, "c", "2025-01-05", "search", "android"),
    *[(4, "d", "2025-01-05", "search", "android")] * 2,
    (4, None, "2025-01-05", "search", "android"),
    (14, "c", "2025-01-09", "video", "android"),
    (5, "e", "2025-01-03", None, ""),
    (5, "e", "2025-01-03", "Search", ""),
    (5, None, "2025-01-03", "search", "ios"),
    (6, None, "2025-01-07", None, None),
    (7, "", "2025-01-07", None, "iOS"),
    (8, "é", "2025-01-07", "total", "ios"),
    (9, "d", "2025-01-07", "social ", "ios"),
    (9, "Z", "2025-01-08", "social ", "ios"),
]

CARDS = [
    *[("a", "2025-01-08", 100)] * 2,
    ("a", "2025-01-09", 70),
    ("b", "2025-01-02", 50),
    ("b", "2025-01-04", None),
    ("b", None, 60),
    ("e", "2025-01-02", 200),
    ("", "2025-01-07", -1),
    ("c", "2025-01-12", None),
    (None, "2025-02-10", 0),
    (None, "2025-02-20", "60.01"),
    ("nobody", "2025-02-21", 5),
]

COSTS = [
    *[("2025-01-01", "search", "ios", "2.01")] * 2,
    ("2025-01-02", "social", "ios", 1),
    ("2025-01-03", "search", "android", "-0.05"),
    ("2025-01-07", None, None, "0.08"),
    ("2025-01-09", "referral", "ios", 0),
    ("2025-01-10", "podcast", "ios", None),
]

JOBS = [
    (1, 9, 3),
    (2, 5, 4),
    (3, None, 1),
    (4, 0, None),
    (5, "1.25", 6),
    (6, 2, 404),
    (8, None, 10),
    (9, 3, 2),
]

PRICE_LOG = [
    (1, "2024-11-03 01:00:00", 2),
    (1, "2024-11-03 01:00:00", "2.5"),
    (1, "2024-11-03 01:00:00", None),
    (1, "2024-11-03 12:00:00", None),
    *[(5, "2024-11-02 00:00:00", "1.25")] * 2,
    (5, "2024-11-04 00:00:00", "1.25"),
    (7, "2024-11-01 00:00:00", 4),
    (3, "2025-01-01 00:00:00", 7),
]

JOB_CLICKS = [
    (1, "2024-11-03 00:59:59.999"),
    *[(1, "2024-11-03 01:00:00")] * 2,
    (1, "2024-11-03 13:00:00"),
    (2, "2024-03-10 02:30:00"),
    *[(job_id, "2024-11-04 00:00:00") for job_id in (None, 2, 3, 4, 5, 6, 7, 8)],
]

CATEGORIES = [
    (1, "Root", None, None),
    (2, None, 1, "stale"),
    (3, " padded", 2, None),
    (4, "orphan", 99, None),
    (5, "own parent", 5, None),
    (6, "under a loop", 8, None),
    (7, "loop", 8, None),
    (8, "loop", 7, None),
    (9, "under an orphan", 4, None),
    (10, "Root", None, None),
    (11, None, None, None),
]


def _event(
    user_id,
    product_id,
    transaction_id,
    event_time,
    event_name,
    revenue,
    days,
    received=None,
):
    return (
        user_id,
        product_id,
        transaction_id,
        event_time,
        event_name,
        revenue,
        days,
        received or event_time,
    )


SUBSCRIPTION_EVENTS = [
    _event("u", "one", 1, "2024-01-01", "trial", None, 45),
    _event("u", "one", 2, "2024-01-31 23:00", "purchase", 10, 30),
    _event(
        "u", "one", 2, "2024-01-31 23:00", "purchase", 10, 30, received="2025-02-01"
    ),
    _event("u", "one", 2, "2024-02-01", "refund", -10, None),
    _event("u", "one", 3, "2024-03-10 02:30", "purchase", "12.5", 7),
    _event("u", "one", 3, "2024-03-10 02:30", "purchase", None, 7),
    _event("u", "two", 4, "2024-06-15", "cancellation", "-0.5", None),
    _event("u", None, 5, "2024-07-01", "Purchase", 3, 30),
    _event("moved", "one", 7, "2024-12-05", "purchase", 8, 365),
    _event("moved", "one", 6, "2024-10-20", "purchase", 6, 30, received="2025-02-10"),
    _event("moved", "one", 6, "2024-11-02", "billing_retry", 1, None),
    _event("moved", None, 8, "2024-12-05", "purchase", 8, 365),
    _event("free", "one", 9, "2024-05-01", "purchase", 0, None),
    _event("free", "one", 10, "2024-08-01", "purchase", None, None),
    _event("new", "one", 11, "2025-02-13", "purchase", 4, 7),
    _event("trial only", "two", 12, "2025-02-19", "trial", 0, 3),
    _event("", "", 13, "2024-09-09", "purchase", 2, 30),
    *[_event(None, "one", 14, "2025-02-01", "purchase", 99, 30)] * 2,
]

AB_USERS = [
    (0, 1, "ad", True, 0, "Monday", 0),
    (1, 1, "ad", True, 0, "Monday", 0),
    (2, 2, "ad", False, 1024, "friday", 24),
    (3, 3, "ad", False, 1023, "", 3),
    (4, 4, "ad", None, -1, "Sunday", None),
    (5, 5, "psa", False, 2147483647, None, 3),
    (6, 6, "psa", False, None, "Monday", -1),
    (7, 7, "AD", None, 3, "Sun", 3),
    (9, 8, None, True, 3, "Monday", 3),
    (10, 9, "", False, 3, "Monday", 3),
]


def _listing(room_id, last_modified, price, name=None, **extra_fields):
    return {
        "room_id": room_id,
        "last_modified": last_modified,
        "price": price,
        "listing_name": name,
        **extra_fields,
    }


LISTINGS = [
    *[
        _listing(
            1,
            "2024-06-26 06:29:37.756760",
            50.0,
            "Café—Loft #2",
            city="São Velmiro",
            reviews=3,
        )
    ]
    * 2,
    _listing(
        1,
        "2024-06-26 06:29:37.756760",
        50.0,
        ' "A", b\\ \n c\r\nd ',
        city=" Orvis",
        reviews=None,
    ),
    _listing(
        1,
        "2024-03-10 02:30:00",
        900.0,
        "静かな部屋",
        room_type="Whole Home",
        borough="",
    ),
    _listing(2, "2025-02-20 00:00:00", NAN, "", bathrooms=NAN, bedrooms=NAN),
    _listing(2, "2025-02-20 00:00:00.000001", -1.0, f"{EM_SPACE}\t", accommodates=-1),
    _listing(3, "2024-02-30 10:00:00", INFINITY, "NA", overall_satisfaction=-1.0),
    _listing(3, "2024-03-16 10", 20.0, minstay=2),
    _listing(3, "2024-03-16 10:00:00\n", 20.0),
    _listing(3, "2024-03-16 24:00:00", 20.0),
    _listing(3, "2024-03-16 10:00:00.1234567", None),
    _listing(4, "", 0.0, neighborhood=f"Old{NO_BREAK_SPACE}"),
    _listing(4, None, 35.5),
]


def _title(row_id, date_added, **overrides):
    return {
        "row_id": row_id,
        "show_id": f"s{row_id}",
        "date_added": date_added,
        **overrides,
    }


TITLES = [
    _title(
        -5,
        None,
        title_type=" Movie",
        rating="74 min",
        description="The café the CAFÉ! x_1 ²",
        listed_in="A, B, A",
    ),
    _title(
        0,
        "",
        title_type="movie",
        director="Ann Bo,, Cy ,Ann Bo",
        country=" ",
        listed_in="A,  B,C, ",
    ),
    _title(
        3,
        f"{EM_SPACE}march 5, 2021",
        title_type="TV Show",
        duration="3 Seasons",
        director="Cy,",
        rating="R ",
    ),
    _title(
        4,
        None,
        title_type="Movie",
        duration="1 h 30 min",
        director="Unknown, Cy",
        country="Peru,Unknown, Peru",
    ),
    _title(
        10**12,
        "junk",
        title='Say "no", twice\\',
        duration="90min",
        rating="XX",
        description="-a-\nline\rbreak",
    ),
    _title(
        10**12 + 1, None, duration="251 min", rating=" ", listed_in="B", description=""
    ),
    _title(10**12 + 2, "February 30, 2020", duration=" ", cast_list=""),
    _title(10**12 + 3, "Mar 5, 2021", duration="2 seasons", rating="minor"),
    _title(10**12 + 4, "1899-12-31", duration="250 min", title="NA"),
    _title(10**12 + 5, "January 1, 2026", show_id=" s3\t", duration="1 min"),
    _title(10**12 + 6, " ", show_id="s4"),
    *(
        _title(
            100 + i, "2020-01-01", show_id="same", title_type="Movie", release_year=1999
        )
        for i in range(11)
    ),
    *(
        _title(
            200 + i, None, title_type="TV Show", release_year=2000, duration="1 Season"
        )
        for i in range(10)
    ),
]

TITLE_CORRECTIONS = [
    (1, "s3", 15.0),
    (2, "s3", 20.0),
    (3, "s3", None),
    (4, "s4", None),
    (5, "unknown", 1.0),
]

NATION = [(0, "ALPHA", 0), (1, "BETA", 0), (2, "ALPHA", 1)]
SUPPLIER = [
    (1, "Same", 1, 0.0),
    (2, "Same", 0, 0.0),
    (3, None, 44, None),
    (4, "Unsold", None, 0.0),
]
CUSTOMER = [
    (1, "Sam", 0, 0.0, "X"),
    (2, "Sam", 2, 0.0, None),
    (3, None, None, 0.0, "Y"),
    (4, "Idle", 77, 0.0, "Y"),
]
PART = [
    (30, "hit", "b", "PROMO", 1, 1.5),
    (31, None, "b", "PROMO", 1, None),
    (32, "quiet", "b", "Folk", 1, NAN),
    (33, "loose", "b", None, 1, 2.0),
    (40, "hit", "b", "promo ", 1, 3.0),
]
ORDERS = [
    {"o_orderkey": order_key, "o_custkey": customer_key}
    for order_key, customer_key in enumerate([1, 2, 3, None, 9], start=1)
]
LINEITEM = [
    dict(zip(("l_orderkey", "l_partkey", "l_suppkey", "l_quantity"), line_item))
    for line_item in [
        *[(1, 30, 1, 2.0)] * 2,
        (1, 30, 2, NAN),
        (2, 31, 1, 1.0),
        (3, 30, None, None),
        (3, 32, 3, 1.0),
        (4, 33, 3, 1.0),
        (5, 30, 9, 4.0),
        (6, 40, 2, 1.0),
        (2, None, 4, 1.0),
        (2, 999, 4, 1.0),
    ]
]

TABLES = {
    "installs": INSTALLS,
    "cards": CARDS,
    "costs": COSTS,
    "job_clicks": JOB_CLICKS,
    "jobs": JOBS,
    "price_log": PRICE_LOG,
    "categories": CATEGORIES,
    "subscription_events": SUBSCRIPTION_EVENTS,
    "ab_users": AB_USERS,
    "listings": LISTINGS,
    "titles": TITLES,
    "title_corrections": TITLE_CORRECTIONS,
    "nation": NATION,
    "supplier": SUPPLIER,
    "customer": CUSTOMER,
    "part": PART,
    "orders": ORDERS,
    "lineitem": LINEITEM,
}
