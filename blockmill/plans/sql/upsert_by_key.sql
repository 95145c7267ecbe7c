WITH {{merged true}}
FROM merged
