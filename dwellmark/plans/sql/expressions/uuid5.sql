list_transform(
    [sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode($1))],
    lambda h: CAST(h[1:12] || '5' || h[14:16] || to_hex(8 + CAST('0x' || h[17] AS INT) % 4) || h[18:32] AS UUID)
)[1]::VARCHAR
