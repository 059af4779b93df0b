"""Sample dataset of 18 invoices with hand-calculated expected report rows."""

INVOICES = [
    (1, "L1", "C1", 1, "ARAP", 10),
    (2, "L2", "C2", 2, "ARAP", 20),
    (3, "L3", "C3", 4, "ACCR", 30),
    (4, "L1", "C4", 6, "ARAP", 40),
    (5, "L2", "C5", 4, "ACCR", 50),
    (6, "L3", "C6", 6, "ACCR", 60),
    (7, "L1", "C1", 2, "ARAP", 10),
    (8, "L2", "C2", 3, "ACCR", 40),
    (9, "L3", "C3", 3, "ACCR", 80),
    (10, "L1", "C4", 5, "ACCR", 100),
    (11, "L2", "C5", 6, "ARAP", 1000),
    (12, "L3", "C6", 4, "ARAP", 80),
    (13, "L1", "C1", 3, "ARAP", 20),
    (14, "L2", "C3", 2, "ACCR", 52),
    (15, "L3", "C3", 4, "ACCR", 35),
    (16, "L1", "C3", 6, "ARAP", 5),
    (17, "L2", "C5", 3, "ACCR", 65),
    (18, "L3", "C6", 5, "ARAP", 65),
]
TIERS = [(f"C{tier}", tier) for tier in range(1, 7)]

# Entity, counterparty, tier, max rating, ARAP sum and ACCR sum; None if the pair has no invoices with that status.
DETAIL = [
    ("L1", "C1", 1, 3, 40, None),
    ("L1", "C3", 3, 6, 5, None),
    ("L1", "C4", 4, 6, 40, 100),
    ("L2", "C2", 2, 3, 20, 40),
    ("L2", "C3", 3, 2, None, 52),
    ("L2", "C5", 5, 6, 1000, 115),
    ("L3", "C3", 3, 4, None, 145),
    ("L3", "C6", 6, 6, 145, 60),
]
_ZERO_FILLED_DETAIL = [
    (entity, party, str(tier), (rating, arap or 0, accr or 0))
    for entity, party, tier, rating, arap, accr in DETAIL
]
_PER_ENTITY = {"L1": (6, 85, 100), "L2": (6, 1020, 207), "L3": (6, 145, 205)}
_PER_TIER = {
    1: (3, 40, 0),
    2: (3, 20, 40),
    3: (6, 5, 197),
    4: (6, 40, 100),
    5: (6, 1000, 115),
    6: (6, 145, 60),
}

_ROWS_BY_LEVEL = {
    0: [
        (entity, party, tier, *measures)
        for entity, party, tier, measures in _ZERO_FILLED_DETAIL
    ],
    1: [
        (entity, party, "Total", *measures)
        for entity, party, _, measures in _ZERO_FILLED_DETAIL
    ],
    2: [
        (entity, "Total", tier, *measures)
        for entity, _, tier, measures in _ZERO_FILLED_DETAIL
    ],
    3: [
        (entity, "Total", "Total", *measures)
        for entity, measures in _PER_ENTITY.items()
    ],
    5: [
        ("Total", f"C{tier}", "Total", *measures)
        for tier, measures in _PER_TIER.items()
    ],
    6: [
        ("Total", "Total", str(tier), *measures) for tier, measures in _PER_TIER.items()
    ],
    7: [("Total", "Total", "Total", 6, 1250, 512)],
}


def level_rows(*level_ids: int) -> list[tuple]:
    """Return the zero-filled rows for the given grouping levels, each prefixed with its level id."""
    return [
        (level_id, *row) for level_id in level_ids for row in _ROWS_BY_LEVEL[level_id]
    ]


CUBE = level_rows(0, 1, 2, 3, 6, 7)
ORDERED = [
    *(
        (0, entity, party, str(tier), *measures)
        for entity, party, tier, *measures in DETAIL
    ),
    *level_rows(3, 5, 6, 1, 2),
]
