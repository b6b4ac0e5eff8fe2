"""Read BPE merge ranks from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from io import BytesIO
from pathlib import Path

# Field numbers and enum values of the SentencePiece protobuf format.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_NORMAL, _USER_DEFINED, _UNUSED = 1, 4, 5
_BPE_MODEL_TYPE = 2
_VARINT, _FIXED_64, _SIZED = 0, 1, 2

SPACE_MARK = "▁"


def read_merge_ranks(path: str) -> dict[str, int]:
    """Return each piece's merge rank, with space markers replaced by spaces. Pieces with equal scores share a rank.

    Only supports BPE models that use byte fallback and apply no normalisation other than adding a leading space.
    """
    model_fields = list(_fields(Path(path).read_bytes()))
    pieces = [
        dict(_fields(value)) for number, value in model_fields if number == _PIECE
    ]
    trainer, normalizer = (
        dict(_fields(dict(model_fields).get(number, b"")))
        for number in (_TRAINER, _NORMALIZER)
    )
    requirements = {
        "be a BPE model": trainer.get(_MODEL_TYPE) == _BPE_MODEL_TYPE,
        "fall back on bytes": trainer.get(_BYTE_FALLBACK),
        "put a space before the text": normalizer.get(_DUMMY_PREFIX, 1)
        and not trainer.get(_SPACE_AS_SUFFIX),
        "keep and mark all spaces": normalizer.get(_ESCAPE_SPACES, 1)
        and not normalizer.get(_SQUEEZE_SPACES, 1),
        "leave characters as they are": not normalizer.get(_CHARACTER_MAP),
        "have no user-defined or unused pieces": not {_USER_DEFINED, _UNUSED}
        & {p.get(_PIECE_KIND) for p in pieces},
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"{path} must {' and '.join(unmet)}")

    scores = {
        piece[_PIECE_TEXT]
        .decode()
        .replace(SPACE_MARK, " "): struct.unpack("<f", piece[_PIECE_SCORE])[0]
        for piece in pieces
        if piece.get(_PIECE_KIND, _NORMAL) == _NORMAL
    }
    ranks = {
        score: rank
        for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
    }
    return {piece: ranks[score] for piece, score in scores.items()}


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 128 else byte - 128 + (read_varint() << 7)

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == _VARINT:
            yield field_number, read_varint()
        else:
            yield field_number, stream.read(
                read_varint()
                if wire_type == _SIZED
                else 8 if wire_type == _FIXED_64 else 4
            )
