"""Operations on text corpora for training language models: formatting, filtering,
near-duplicate search, pseudonyms, packing and sharding."""
