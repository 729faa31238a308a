"""Plain Python versions of the trie and the repair of conversations, for small tables."""

from __future__ import annotations

from collections import defaultdict

NEXT = {"0": {"s": "1", "u": "2"}, "1": {"u": "2"}, "2": {"a": "3"}, "3": {"u": "2"}}
ROLE = {"u": "user", "a": "assistant"}


def plain_trie(paths: dict[int, tuple]) -> list[tuple]:
    """``paths`` maps a conversation to its (role, text) turns. The last column lists the
    conversations that end at the node."""
    nodes, children = defaultdict(list), defaultdict(list)
    for conv, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            nodes[path[:depth]].append(conv)
    leaves, saved = {}, {}
    for path in sorted(nodes, key=len, reverse=True):
        below = children[path]
        leaves[path] = sum(leaves[c] for c in below) or 1
        saved[path] = (len(nodes[path]) - 1) * (len(path[-1][1]) if path else 0) + sum(saved[c] for c in below)
        if path:
            children[path[:-1]].append(path)
    return [
        (m[0], len(p), nodes[p[:-1]][0] if p else None, len(m), len(children[p]), leaves[p], saved[p], [c for c in m if paths[c] == p])
        for p, m in nodes.items()
    ]


def plain_repair(turns: list[tuple]) -> tuple:
    """``turns`` are (turn, role, text) in order. Returns gaps, blank, duplicate, truncated, illegal,
    cost, audit and the repaired (role, text) turns. Compares whole audits, which takes long."""
    numbers = [n for n, _, _ in turns if n is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    seen, faults = set(), []
    for _, role, text in turns:
        left = text.strip(" \t\n\r\v\f")
        faults.append("b" if not left else "d" if (role, text) in seen else "t" if left[-1] not in ".!?" else "")
        seen.add((role, text))
    initials = [role[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))

    def with_inserts(best: dict) -> dict:
        for _ in range(4):
            for state, roles in NEXT.items():
                for to in (to for role, to in roles.items() if role != "s"):
                    best[state] = min(best[state], (best[to][0] + 5, "I" + best[to][1]))
        return best

    best = with_inserts({"0": (0, ""), "1": (10**9, ""), "2": (10**9, ""), "3": (0, "")})
    for fault, initial in zip(faults[::-1], initials[::-1]):
        now = {}
        for state, roles in NEXT.items():
            ways = [(best[state][0] + 2, "D" + best[state][1])]
            stay = 5 if fault == "t" else 0
            if fault not in ("b", "d"):
                ways += [(best[roles[initial]][0] + stay, "K" + best[roles[initial]][1])] if initial in roles else []
                ways += [(best[to][0] + stay + 1, "R" + best[to][1]) for role, to in roles.items() if role != "s"]
            now[state] = min(ways)
        best = with_inserts(now)
    cost, audit = best["0"]
    left, state, repaired = iter(turns), "0", []
    for edit in audit:
        role, text = next(left)[1:] if edit != "I" else ("", "")
        if edit != "D":
            role = role if edit == "K" else ROLE[next(r for r in NEXT[state] if r != "s")]
            state = NEXT[state][role[:1]]
            repaired.append((role, text))
    return gaps, *(faults.count(f) for f in "bdt"), illegal, cost, audit, repaired
