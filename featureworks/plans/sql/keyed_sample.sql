-- Example rows whose id hashes below 0.6 * 2^32 (md5 of '11:' + id).
SELECT example_id, dataset, label, size, indices, feature_values FROM examples WHERE ('0x' || substr(md5('11:' || CAST(example_id AS VARCHAR)), 1, 8))::BIGINT < 0.6 * 4294967296
