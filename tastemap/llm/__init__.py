"""Operations of a training-data pipeline: packing, fingerprints, mixing,
sharding, similarity joins, secret scans, language identification, embedding
de-duplication, training order and quality scoring."""
