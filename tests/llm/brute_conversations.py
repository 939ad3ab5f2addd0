"""Plain versions of the conversation operators, to compare them with on small rows."""

from __future__ import annotations

import hashlib
import heapq
from collections import defaultdict

WHITE = " \t\n\x0b\x0c\r"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def ordered(rows):
    """Rows (conv_id, turn, role, text) of each conversation in order, null turns first."""
    convs = defaultdict(list)
    for conv_id, turn, role, text in rows:
        convs[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: [(t[1] if t[0] else None, t[2], t[3]) for t in sorted(turns)] for c, turns in convs.items()}


def cheapest(turns):
    """Dijkstra over places and roles: letters, cost and repaired turns of (fault, role, text)."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, last, out = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return audit, cost, out
        if (at, last) in done:
            continue
        done.add((at, last))
        for initial in {"": "su", "s": "u", "u": "a", "a": "u"}[last]:
            name = {"s": "system", "u": "user", "a": "assistant"}[initial]
            if initial != "s":
                heapq.heappush(heap, (cost + 5, audit + "I", at, initial, (*out, (name, ""))))
            if at < len(turns) and turns[at][0] in ("", "truncated"):
                fault, role, text = turns[at]
                stays = cost + 5 * (fault == "truncated")
                if role[:1] == initial:
                    heapq.heappush(heap, (stays, audit + "K", at + 1, initial, (*out, (role, text))))
                if initial != "s":
                    heapq.heappush(heap, (stays + 1, audit + "R", at + 1, initial, (*out, (name, text))))
        if at < len(turns):
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, last, out))


def repairs(rows):
    """conv_id to (gaps, blank, duplicate, truncated, illegal, cost, audit, digest of the repaired turns)."""
    result = {}
    for conv_id, turns in ordered(rows).items():
        numbers = [t for t, _, _ in turns if t is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        marked, seen = [], set()
        for _, role, text in turns:
            said = text.strip(WHITE)
            fault = "blank" if not said else "duplicate" if (role, text) in seen else "" if said[-1] in ".!?" else "truncated"
            seen.add((role, text))
            marked.append((fault, role, text))
        count = [sum(m[0] == f for m in marked) for f in ("blank", "duplicate", "truncated")]
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
        audit, cost, out = cheapest(marked)
        result[conv_id] = (gaps, *count, illegal, cost, audit, sha("\n".join(f"{r}:{t}" for r, t in out)))
    return result


def prefix_nodes(rows, ids=()):
    """Rows of the trie: conv_id, depth, parent, members, children, leaves, saved characters, digest."""
    convs = {c: tuple(t[1:] for t in turns) for c, turns in ordered(rows).items()}
    convs.update({c: () for c in ids if c not in convs})
    members = defaultdict(list)
    for conv_id, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for prefix in members:
        if prefix:
            children[prefix[:-1]] += 1
    for prefix, own in members.items():
        for depth in range(len(prefix) + 1):
            leaves[prefix[:depth]] += children[prefix] == 0
            saved[prefix[:depth]] += (len(own) - 1) * len(prefix[-1][1]) if prefix else 0
    return sorted(
        (
            min(own), len(p), min(members[p[:-1]]) if p else -1, len(own), children[p], leaves[p], saved[p],
            sha(",".join(str(c) for c in sorted(own) if len(convs[c]) == len(p))),
        )
        for p, own in members.items()
    )
