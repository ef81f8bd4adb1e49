count(*) FILTER (event_type IN ('like', 'comment', 'share', 'bookmark'))
