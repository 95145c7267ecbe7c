/* A hex quantity as signed epoch seconds, or the epoch if that is out of range. */
list_transform(
    [({{u64 :argument}}::HUGEINT + (1::HUGEINT << 63)) % (1::HUGEINT << 64) - (1::HUGEINT << 63)],
    lambda seconds: make_timestamptz(
        (CASE WHEN seconds BETWEEN -8334601228800 AND 8210266876799 THEN seconds ELSE 0 END)::BIGINT
        * 1000000))[1]
