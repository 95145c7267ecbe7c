/* A valid hex quantity of any size, built up bit by bit; null for other text. */
list_reduce(
    list_transform(
        string_split(
            unhex(nullif(regexp_extract(:argument, '^(?:0x)?\+?([0-9a-fA-F]+)$', 1),
                ''))::BIT::VARCHAR,
            ''),
        lambda digit: digit::BIGNUM),
    lambda total, digit: total + total + digit)
