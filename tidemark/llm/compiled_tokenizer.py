"""A byte-level byte-pair tokenizer as finite-state machines.

The tokenizer is compiled into two machines that run after each other. Both go
through many texts in lockstep with numpy, and no text is too long or too odd for them.

* The splitter cuts a text into the pieces that are merged separately. It has a
  dozen states, so every chunk of a text gets a map from each state at its start to the
  state at its end. A parallel prefix scan composes these maps, which tells every
  chunk where it really starts. A very long text is therefore no long chain of work.
* The merger reads the bytes of a piece. Its transitions carry by how much the
  number of tokens changes with that byte, so the sum along a path is the number
  of tokens of the piece. Its states are compiled when a text first needs them.

Two facts about byte-pair merges make the merger possible. The tokens of a piece
are those of a shorter beginning of it and one more, and a row of tokens is what
the tokenizer gives exactly if each two neighbours are. A state therefore holds, for
each place where a longer token may still begin, how far that token has come and which
token ends there. To list a piece's tokens, one goes back from its end: the state there names
the last token, the state before that token the one before it, and so on.
"""

from __future__ import annotations

import json

import numpy as np

#: Kinds of characters that the splitter tells apart. END stands between texts; SKIP changes nothing.
END, SPACE, WHITE, QUOTE, STMD, RV, E, L, LETTER, NUMBER, OTHER, SKIP = range(12)
LETTERS = (STMD, RV, E, L, LETTER)
#: Its states: what the current piece consists of so far.
(START, IN_LETTERS, IN_NUMBERS, IN_OTHERS, ONE_SPACE, ONE_WHITE, SPACE_LAST, WHITE_LAST,
 AT_QUOTE, QUOTE_RV, QUOTE_L) = range(11)
#: A piece begins at this character, at the one before it.
HERE, BEFORE = 1, 2

#: Characters of a chunk of the splitter.
CHUNK = 256
#: Bytes of texts that callers should pass at once: arrays of all their tokens are held then.
BLOCK = 1 << 18
#: States that a merger may have; each takes a kilobyte once it is used, and Python objects as large again.
STATES = 1 << 15
#: Longer tokens up to which a state knows each by itself; beyond, it only knows the token before them.
MANY = 6
#: Pieces still open when the merger leaves the lockstep and follows each by itself.
FEW = 8


def splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and where pieces begin, by state and kind of character.

    The pieces are those of the pattern
    's|'t|'re|'ve|'m|'ll|'d| ?letters| ?numbers| ?others|white space, whose last
    character goes to what follows it.
    """
    to, begins = np.zeros((11, 12), np.uint8), np.zeros((11, 12), np.uint8)
    first = {END: START, SPACE: ONE_SPACE, WHITE: ONE_WHITE, QUOTE: AT_QUOTE, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS}
    first |= dict.fromkeys(LETTERS, IN_LETTERS)
    runs = dict.fromkeys(LETTERS, IN_LETTERS) | {NUMBER: IN_NUMBERS, QUOTE: IN_OTHERS, OTHER: IN_OTHERS}
    more = {SPACE: SPACE_LAST, WHITE: WHITE_LAST}
    goes_on = {
        START: {}, IN_LETTERS: dict.fromkeys(LETTERS, IN_LETTERS), IN_NUMBERS: {NUMBER: IN_NUMBERS},
        IN_OTHERS: {QUOTE: IN_OTHERS, OTHER: IN_OTHERS}, ONE_SPACE: runs | more, ONE_WHITE: more,
        SPACE_LAST: more, WHITE_LAST: more,
        AT_QUOTE: {STMD: START, RV: QUOTE_RV, L: QUOTE_L, QUOTE: IN_OTHERS, OTHER: IN_OTHERS},
        QUOTE_RV: {E: START}, QUOTE_L: {L: START}}
    for state, known in goes_on.items():
        for kind in range(SKIP):
            to[state, kind], begins[state, kind] = (known[kind], 0) if kind in known else (first[kind], HERE)
        to[state, SKIP] = state
    for kind, state in runs.items():
        to[SPACE_LAST, kind], begins[SPACE_LAST, kind] = state, BEFORE
        begins[WHITE_LAST, kind] = HERE | BEFORE
    for state in (QUOTE_RV, QUOTE_L):  # no ending such as 're: the letter after the quote begins a piece
        for kind in range(SKIP):
            if to[state, kind] != START or kind == END:
                begins[state, kind] = BEFORE if kind in LETTERS else HERE | BEFORE
    return to, begins


TO, BEGINS = splitter()


def composed(kinds: np.ndarray) -> np.ndarray:
    """The splitter's state before each chunk of ``kinds`` (chunks by characters), from START on."""
    maps = np.tile(np.arange(11, dtype=np.uint8), (len(kinds), 1))
    flat = TO.reshape(-1)
    for column in kinds.T:
        maps = flat[maps.astype(np.intp) * 12 + column[:, None]]
    step = 1
    while step < len(maps):  # after each step, a map covers twice as many chunks
        maps[step:] = np.take_along_axis(maps[step:], maps[:-step].astype(np.intp), 1)
        step *= 2
    return np.append(np.uint8(START), maps[:-1, START])


def piece_starts(kinds: np.ndarray) -> np.ndarray:
    """Whether a piece begins at each character; END characters count as pieces."""
    n = len(kinds)
    chunks = np.full(-(-n // CHUNK) * CHUNK, SKIP, np.uint8)
    chunks[:n] = kinds
    chunks = chunks.reshape(-1, CHUNK)
    state, found = composed(chunks), np.zeros(chunks.shape, np.uint8)
    to, begins = TO.reshape(-1), BEGINS.reshape(-1)
    for i, column in enumerate(chunks.T):
        at = state.astype(np.intp) * 12 + column
        found[:, i], state = begins[at], to[at]
    found = found.reshape(-1)[:n]
    starts = found & HERE != 0
    starts[:-1] |= found[1:] & BEFORE != 0
    return starts


class Machine:
    """Both machines of one tokenizer file, as far as texts have needed them."""

    def __init__(self, described: str) -> None:
        from tokenizers import Tokenizer

        said = json.loads(described)
        splits, model = said["pre_tokenizer"] or {}, said["model"]
        if (said["normalizer"] or model["type"] != "BPE" or splits.get("type") != "ByteLevel" or splits.get("add_prefix_space")
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in said["added_tokens"])):
            raise ValueError("only byte-level byte-pair tokenizers without a normalizer can be compiled")
        coder = Tokenizer.from_str(described)
        self.splits, self.model = coder.pre_tokenizer, coder.model
        self.special = [t["content"].encode() for t in said["added_tokens"]]
        self.kinds = np.full(0x110000, 255, np.uint8)
        plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
        self.letters = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(sorted({*range(256)} - {*plain}))}
        back = {c: b for b, c in self.letters.items()}
        self.text_of = {i: text for text, i in model["vocab"].items()}
        self.child: dict[int, int] = {}
        self.token = [-1]
        self.below: list[list[int]] = [[]]
        for text, i in model["vocab"].items():
            node = 0
            if all(c in back for c in text):
                for c in text:
                    self.below[node].append(i)
                    node = self.child.setdefault(node << 8 | back[c], len(self.token))
                    if node == len(self.token):
                        self.token.append(-1)
                        self.below.append([])
                self.token[node] = i
        self.length = np.zeros(max(self.text_of) + 1, np.int64)
        self.length[[*self.text_of]] = [*map(len, self.text_of.values())]
        self.neighbours: dict[int, bool] = {}
        self.open: dict[int, object] = {}
        #: Next state times 256, plus 128 and the change in tokens; 0: not compiled yet. State 1 keeps pieces that need a state too many.
        self.moves = np.zeros((STATES, 256), np.int32)
        self.moves[1] = 1 << 8 | 128
        self.states: dict[tuple, int] = {}
        self.held: list[tuple] = [((0, -1, 0),), ()]

    def kinds_of(self, codes: np.ndarray) -> np.ndarray:
        """The kind of each character, as the tokenizer's own splitter sees it."""
        kinds = self.kinds[codes]
        for code in np.unique(codes[kinds == 255]):
            c = chr(code)
            joined = [len(self.splits.pre_tokenize_str(x + c)) == 1 for x in "a1!"]
            self.kinds[code] = {" ": SPACE, "'": QUOTE, "e": E, "l": L, "r": RV, "v": RV}.get(
                c, STMD if c in "stmd" else LETTER if joined[0] else NUMBER if joined[1] else OTHER if joined[2] else WHITE)
        return self.kinds[codes]

    def together(self, last: int, token: int) -> bool:
        """Whether the tokenizer keeps these two tokens when their texts meet (-1: the piece begins)."""
        pair = last << 32 | token
        if pair not in self.neighbours:
            text = self.text_of[token] if last < 0 else self.text_of[last] + self.text_of[token]
            self.neighbours[pair] = [t.id for t in self.model.tokenize(text)] == [t for t in (last, token) if t >= 0]
        return self.neighbours[pair]

    def chances(self, node: int, last: int) -> object:
        """Names which longer tokens can still follow ``last`` from this node on; None: none can."""
        key = last << 32 | node
        if key not in self.open:
            tokens = self.below[node]
            name = last if len(tokens) > MANY else tuple(t for t in tokens if self.together(last, t))
            self.open[key] = None if name == () else name
        return self.open[key]

    def compiled(self, state: int, byte: int) -> int:
        """The move from a state with one byte."""
        going, found = [], None
        for node, last, before in self.held[state]:
            node = self.child.get(node << 8 | byte)
            if node is not None:
                going.append((node, last, before))
                if found is None and self.token[node] >= 0 and self.together(last, self.token[node]):
                    found = self.token[node], before + 1
        token, change = found
        now = [(node, last, before - change) for node, last, before in going if self.chances(node, last) is not None]
        key = (*((node, self.chances(node, last), before) for node, last, before in now), token)
        to = self.states.get(key)
        if to is None:
            to = len(self.held)
            if to == STATES:
                return 1 << 8 | 128
            self.states[key] = to
            self.held.append((*now, (0, token, 0)))
        return to << 8 | 128 + change

    def run(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, path: np.ndarray | None = None) -> np.ndarray:
        """The number of tokens of each piece of ``data``; ``path`` takes the state after each byte.

        A piece that needs a state too many has -1 instead.
        """
        order = np.argsort(start - end, kind="stable")
        at, length = start[order], (end - start)[order]
        state, count = np.zeros(len(at), np.int32), np.zeros(len(at), np.int32)
        flat = self.moves.reshape(-1)
        longer = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), "left")
        steps = int(np.searchsorted(-longer, -FEW, "right"))
        for i, n in enumerate(longer[:steps].tolist()):
            here = at[:n] + i
            where = state[:n] * 256 + data[here]
            move = flat[where]
            missing = np.flatnonzero(move == 0)
            if len(missing):
                for x in np.unique(where[missing]).tolist():
                    flat[x] = self.compiled(x >> 8, x & 255)
                move = flat[where]
            state[:n] = move >> 8
            count[:n] += (move & 255) - 128
            if path is not None:
                path[here] = state[:n]
        for k in range(longer[steps] if steps < len(longer) else 0):
            now, total, passed = int(state[k]), int(count[k]), []
            for byte in data[at[k] + steps:at[k] + length[k]].tolist():
                move = int(flat[now << 8 | byte])
                if not move:
                    flat[now << 8 | byte] = move = self.compiled(now, byte)
                now, total = move >> 8, total + (move & 255) - 128
                passed.append(now)
            state[k], count[k] = now, total
            if path is not None:
                path[at[k] + steps:at[k] + length[k]] = passed
        out = np.empty(len(at), np.int64)
        out[order] = np.where(state == 1, -1, count)
        return out

    def merged(self, piece: np.ndarray) -> list[int]:
        """A piece's tokens without the machine."""
        return [t.id for t in self.model.tokenize("".join(map(self.letters.get, piece.tolist())))]

    def pieces(self, data: np.ndarray, ends: np.ndarray, passed: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
        """First byte and end byte of each piece of the texts between ``ends``, but for the stretches that are ``passed``."""
        codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        place = np.flatnonzero(data & 0xC0 != 0x80)
        kinds = self.kinds_of(codes)
        for first, last in passed:
            kinds[np.searchsorted(place, first):np.searchsorted(place, last)] = SKIP
        before = np.searchsorted(place, ends)
        starts = piece_starts(np.insert(kinds, before, END))
        place = np.insert(place, before, ends)[starts]
        piece = np.flatnonzero(~np.insert(np.zeros(len(kinds), bool), before, True)[starts])
        return place[piece], place[piece + 1]

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The number of tokens of each text; a special token's string counts as that token."""
        raw = data.tobytes()
        total, passed = np.zeros(len(offsets) - 1, np.int64), []
        for special in self.special:
            found = raw.find(special)
            while found >= 0:
                text = int(np.searchsorted(offsets, found, "right")) - 1
                if found + len(special) <= offsets[text + 1]:
                    passed.append((found, found + len(special)))
                    total[text] += 1
                found = raw.find(special, found + len(special))
        ends = np.sort(np.append(offsets, [first for first, _ in passed]).astype(np.int64))
        start, end = self.pieces(data, ends, passed)
        found = self.run(data, start, end)
        for k in np.flatnonzero(found < 0):
            found[k] = len(self.merged(data[start[k]:end[k]]))
        np.add.at(total, np.searchsorted(offsets, start, "right") - 1, found)
        return total

    def tokens(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and end bytes of all texts' tokens in order; special tokens' strings are plain text."""
        start, end = self.pieces(data, offsets, [])
        path, at = np.zeros(len(data), np.int32), np.full(len(data), -1, np.int32)
        lost = self.run(data, start, end, path) < 0
        last = np.array([held[-1][1] if held else 0 for held in self.held], np.int32)
        first, now = start[~lost], end[~lost] - 1
        while len(now):
            at[now] = token = last[path[now]]
            now = now - self.length[token]
            going = now >= first
            first, now = first[going], now[going]
        for k in np.flatnonzero(lost):
            found = np.array(self.merged(data[start[k]:end[k]]))
            at[start[k] + np.cumsum(self.length[found]) - 1] = found
        ends = np.flatnonzero(at >= 0)
        return at[ends], ends + 1


_machines: dict[int, Machine] = {}


def machine(described: str) -> Machine:
    """The machine of a tokenizer file's text, kept by the Python worker for its next tasks."""
    key = hash(described)
    if key not in _machines:
        _machines[key] = Machine(described)
    return _machines[key]
