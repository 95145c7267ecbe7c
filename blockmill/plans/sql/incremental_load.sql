WITH {{merged datetime > mark}}
FROM merged
