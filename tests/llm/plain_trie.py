"""The prefix trie in plain Python, to compare with."""

import hashlib
from collections import defaultdict


def plain_trie(conversations):
    """Rows of the trie of {conv_id: turns (role, text)}."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += children[node] == 0
            saved[node[:d]] += (len(convs) - 1) * (len(node[-1][1].encode()) if node else 0)
    for node, convs in members.items():
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        sha = hashlib.sha256(ends.encode()).hexdigest()
        yield min(convs), len(node), parent, len(convs), children[node], leaves[node], saved[node], sha
