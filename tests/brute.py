"""Brute-force reference implementations in plain Python, written for clarity rather than speed."""

from collections import Counter, defaultdict
from itertools import permutations

import numpy as np


def sets_by_key(pairs):
    grouped = defaultdict(set)
    for key, value in pairs:
        grouped[key].add(value)
    return dict(grouped)


def venues_by_user(checkins):
    return sets_by_key((user, venue) for venue, user in checkins)


def common_counts(checkins):
    return dict(
        Counter(
            pair
            for visitors in sets_by_key(checkins).values()
            for pair in permutations(visitors, 2)
        )
    )


def best(scores, k=3):
    """Return ``key, rank, candidate, score`` for the top ``k`` positive scores per key."""
    candidates_by_key = sets_by_key(
        (key, (-score, candidate))
        for (key, candidate), score in scores.items()
        if score > 0
    )
    ranked = (
        (key, enumerate(sorted(candidates)[:k], 1))
        for key, candidates in candidates_by_key.items()
    )
    return Counter(
        (key, rank, candidate, -score)
        for key, candidates in ranked
        for rank, (score, candidate) in candidates
    )


def raised(counts, events):
    """Return the counts after applying each ``userid, increment, friendid`` event in both directions."""
    counts = dict(counts)
    for user, increment, friend in events:
        for pair in (user, friend), (friend, user):
            counts[pair] = (counts.get(pair) or 0) + increment
    return counts


def neighbours(edges):
    """Build an undirected, weighted adjacency map from ``userid, friendid, weight`` edges."""
    adjacency = defaultdict(dict)
    for user, friend, weight in edges:
        adjacency[user][friend] = adjacency[friend][user] = weight
    return dict(adjacency)


def hop_distances(adjacency, start):
    hops, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency.get(node, {}).keys() - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


def pagerank(adjacency, passes):
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(passes):
        contributions = {
            user: scores[user] / sum(weights.values())
            for user, weights in adjacency.items()
        }
        incoming = {
            user: sum(
                contributions[neighbour] * weight
                for neighbour, weight in adjacency[user].items()
            )
            for user in adjacency
        }
        scores = {
            user: 0.15 / len(adjacency) + 0.85 * incoming[user] for user in adjacency
        }
    return scores


def propagate_labels(adjacency, passes):
    def select_label(user):
        votes = Counter({labels[user]: max(adjacency[user].values())})
        for neighbour, weight in adjacency[user].items():
            votes[labels[neighbour]] += weight
        return min(votes, key=lambda label: (-votes[label], label))

    labels = {user: user for user in adjacency}
    for _ in range(passes):
        labels = {user: select_label(user) for user in adjacency}
    return labels


def core_numbers(adjacency):
    remaining = {user: set(adjacent) for user, adjacent in adjacency.items()}
    cores = {}
    level = 0
    while remaining:
        user = min(remaining, key=lambda node: len(remaining[node]))
        cores[user] = level = max(level, len(remaining[user]))
        for neighbour in remaining.pop(user):
            remaining[neighbour].remove(user)
    return cores


def stopping_probabilities(checkins):
    """Return the sorted users and the matrix of probabilities that a random walk from one stops at another."""
    venues, users = (np.unique(ids, return_inverse=True) for ids in zip(*checkins))
    visited = np.zeros((len(users[0]), len(venues[0])))
    visited[users[1], venues[1]] = 1
    damped_transition = (
        (visited / visited.sum(axis=1, keepdims=True))
        @ (visited / visited.sum(axis=0)).T
        / 2
    )
    return users[0].tolist(), np.linalg.solve(
        np.eye(len(visited)) - damped_transition, damped_transition
    )
