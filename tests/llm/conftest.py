import pytest


@pytest.fixture(scope="session")
def tokenizer(tmp_path_factory):
    """A small byte-level BPE file with a few merges written by hand and one added token."""
    from tokenizers import Tokenizer, decoders, models, pre_tokenizers

    merges = [("t", "h"), ("th", "e"), ("Ġ", "the"), ("Ġ", "a"), ("Ġ", "Ġ"), ("i", "n"), ("in", "g"), ("ĠĠ", "Ġ")]
    pieces = ["<end>", *sorted(pre_tokenizers.ByteLevel.alphabet()), *(a + b for a, b in merges)]
    made = Tokenizer(models.BPE({p: i for i, p in enumerate(pieces)}, merges))
    made.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    made.decoder = decoders.ByteLevel()
    made.add_special_tokens(["<|endoftext|>"])
    path = tmp_path_factory.mktemp("tokenizer") / "byte_bpe_50k.json"
    made.save(str(path))
    return str(path)
