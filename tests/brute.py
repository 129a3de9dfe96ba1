"""Brute-force statements of the linkage rounds over Python rows, for property tests.

They work from candidate pairs and distinct counts, not from per-block aggregates.
"""

from __future__ import annotations


def initial(p):
    return p[0] + "." + p[p.index(" "):] if p is not None and " " in p else p


def surname(p):
    return p[p.index(" ") + 1:] if p is not None and " " in p else p


def cascade(event_rows, roster_rows):
    """event_rows: (player, event_team); roster_rows: (id, name, last_name, club) prepared.

    Returns {round: set of (player, id)}.
    """
    players = {p for p, _ in event_rows if p is not None}
    ev = {(p, t) for p, t in event_rows if p is not None}
    out = {}
    # Round 1: exact name of exactly one id.
    r1 = set()
    for p in players:
        ids = {i for i, n, _, _ in roster_rows if n == p}
        if len(ids) == 1:
            r1.add((p, next(iter(ids))))
    out[1] = r1
    linked_p = {p for p, _ in r1}
    linked_i = {i for _, i in r1}
    # Round 2: initial key and team; the id's block has one free player.
    pairs2 = {
        (p, i)
        for p, t in ev
        for i, n, _, c in roster_rows
        if n is not None and c is not None and t is not None and initial(p) == n and t == c
    }
    r2 = set()
    for p, i in pairs2:
        if i in linked_i:
            continue
        free_players = {q for q, j in pairs2 if j == i and q not in linked_p}
        if len(free_players) == 1:
            r2.add((p, i))
    out[2] = r2
    linked_p |= {p for p, _ in r2}
    linked_i |= {i for _, i in r2}
    for rnd, key, rkey in ((3, initial, 1), (4, surname, 2)):
        free = {
            (p, row[0])
            for p in players
            for row in roster_rows
            if p not in linked_p and row[0] not in linked_i and row[rkey] is not None and key(p) == row[rkey]
        }
        links = {
            (p, i)
            for p, i in free
            if len({j for q, j in free if q == p}) == 1 and len({q for q, j in free if j == i}) == 1
        }
        out[rnd] = links
        linked_p |= {p for p, _ in links}
        linked_i |= {i for _, i in links}
    return out
