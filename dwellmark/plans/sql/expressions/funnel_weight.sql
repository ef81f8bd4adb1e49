CASE $1 WHEN 'click' THEN 1 WHEN 'like' THEN 2 WHEN 'comment' THEN 3 WHEN 'share' THEN 4 WHEN 'bookmark' THEN 1.5
    ELSE 0 END::DOUBLE
