from tokenizers import Tokenizer

from tessera.llm import encoding


def test_ids_stay_right_when_the_memory_is_full(monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED", 20)
    path = encoding.tokenizer_path()
    encoder, library = encoding.WordEncoder(path), Tokenizer.from_file(path)
    for i in range(200):
        text = f"the word{i} is, x{i % 7}y again é{i % 13}"
        ids = b"".join(n.to_bytes(4, "little") for n in library.encode(text, add_special_tokens=False).ids)
        assert encoder.encode(text.encode()) == ids
        assert len(encoder) + len(encoder.older) <= 21 and len(encoder.known) + len(encoder.known_older) <= 21
    assert b"the" in encoder or b"the" in encoder.older
