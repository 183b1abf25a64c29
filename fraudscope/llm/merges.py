"""Applies the merges of a BPE vocabulary to many words at once."""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np

NO_MERGE = np.iinfo(np.int32).max


class MergeReplay:
    """Replays merges over a corpus of distinct words.

    An inverted index leads from a merge's rank to the places where it applies.  Merges are
    made in rank order at all of their places at once, and only the pairs beside them are
    looked up again.
    """

    def __init__(self, merges: dict[tuple[int, int], tuple[int, int]]) -> None:
        """``merges`` gives the rank and the new token for each pair of tokens that may be joined."""
        keyed = sorted((left << 32 | right, rank, token) for (left, right), (rank, token) in merges.items())
        self.keys, ranks, tokens = np.array(keyed, np.int64).reshape(-1, 3).T.copy()
        self.ranks = ranks.astype(np.int32)
        self.token_of = np.zeros(int(ranks.max(initial=0)) + 1, np.int32)
        self.token_of[ranks] = tokens
        rank_of = np.full(int(max(tokens.max(initial=0), (self.keys >> 32).max(initial=0), (self.keys & 0xFFFFFFFF).max(initial=0))) + 1, -1)
        rank_of[tokens] = ranks
        # Merges whose token can at once take part in an earlier merge.  After each of them the
        # word has to be looked at anew before the next one.
        made = [rank_of[side] for side in (self.keys >> 32, self.keys & 0xFFFFFFFF)]
        self.hasty = {int(rank) for side in made for rank in side[ranks < side]}

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_MERGE)

    def replay(self, ids: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
        """Final tokens of each word, as if its lowest-ranked, leftmost pair were merged again and again.

        ids: the first tokens of all words, one after another.  lengths: how many each
        word has, at least 1.
        """
        if not len(lengths):
            return []
        ends = np.cumsum(lengths)
        size = int(ends[-1])
        ids = np.append(ids, 0).astype(np.int32)
        word_of = np.repeat(np.arange(len(lengths)), lengths)
        after, before = np.arange(1, size + 2), np.arange(-1, size)
        after[ends - 1] = before[ends - lengths] = size  # the place past the end stands for no neighbour
        alive = np.ones(size, bool)
        rank_at = np.append(self.pair_ranks(ids[:-1], ids[after[:-1]]), NO_MERGE)
        rank_at[ends - 1] = NO_MERGE
        places: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def enter(at: np.ndarray) -> None:
            found = rank_at[at]
            order = np.argsort(found, kind="stable")[: np.count_nonzero(found != NO_MERGE)]
            at, found = at[order], found[order]
            starts = [0, *(np.flatnonzero(found[1:] != found[:-1]) + 1).tolist(), len(at)]
            for start, end in zip(starts, starts[1:]):
                if start < end:
                    rank = int(found[start])
                    if rank not in places:
                        places[rank] = []
                        heappush(waiting, rank)
                    places[rank].append(at[start:end])

        enter(np.arange(size))
        while waiting:
            rank = heappop(waiting)
            at = np.sort(np.concatenate(places.pop(rank)))
            at = at[(rank_at[at] == rank) & np.append(True, at[1:] != at[:-1])]
            if not len(at):
                continue
            if rank in self.hasty:
                _, leftmost = np.unique(word_of[at], return_index=True)
                chosen = at[leftmost]
            else:
                # In a run of overlapping pairs every other one is merged, from the left.
                position = np.arange(len(at))
                overlaps = np.append(False, after[at[:-1]] == at[1:])
                run_start = np.maximum.accumulate(np.where(overlaps, 0, position))
                chosen = at[(position - run_start) % 2 == 0]
            gone = after[chosen]
            ids[chosen] = self.token_of[rank]
            alive[gone] = False
            rank_at[gone] = NO_MERGE
            after[chosen] = after[gone]
            before[after[chosen]] = chosen
            beside = np.concatenate([chosen, before[chosen]])
            beside = beside[beside < size]
            following = after[beside]
            rank_at[beside] = np.where(following < size, self.pair_ranks(ids[beside], ids[following]), NO_MERGE)
            enter(np.concatenate([beside, at]) if rank in self.hasty else beside)
        merged = ids[:-1][alive]
        stops = np.cumsum(alive)[ends - 1].tolist()
        return [merged[start:stop] for start, stop in zip([0, *stops], stops)]
