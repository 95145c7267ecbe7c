WITH {{fetched}}
FROM fetched
