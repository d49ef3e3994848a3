"""Brute-force reference implementations of logic that cannot be expressed in SQL."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import count
from os.path import commonprefix


def within_one_edit(a: str, b: str) -> bool:
    prefix_length = len(commonprefix([a, b]))
    a, b = a[prefix_length:], b[prefix_length:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:]


def propagate(memberships: list[tuple], seeds: dict) -> list[tuple]:
    """Run label propagation and return (member, label, step) for each member.

    All labelled members vote in every step.
    """
    labelled = {member: (label, 0) for member, label in seeds.items()}
    edges = {(member, group) for member, group in memberships if group is not None}
    for step in count(1):
        votes, candidate_labels = defaultdict(Counter), defaultdict(list)
        for member, group in edges:
            if member in labelled:
                votes[group][labelled[member][0]] += 1
        for member, group in edges:
            if member not in labelled and group in votes:
                candidate_labels[member].append(
                    min((-n, label) for label, n in votes[group].items())[1]
                )
        if not candidate_labels:
            break
        labelled |= {
            member: (min(labels), step) for member, labels in candidate_labels.items()
        }
    members = {member for member, _ in memberships}
    return [(member, *labelled.get(member, (None, None))) for member in members]
