strftime(datetime AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ')
