/* No position among these texts lies from 2^63 to 2^64-1. */
len(list_filter(
    :argument, lambda text: regexp_full_match(text, '(0x)?\+?0*[89a-fA-F][0-9a-fA-F]{15}'))) = 0
