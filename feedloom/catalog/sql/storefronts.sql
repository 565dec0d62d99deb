-- Each shop with the address under which its products lie.
SELECT *, replace(nullif(domain, ''), 'www.', '') AS bare,
    'https://' || if(len(string_split(bare, '.')) < 3, 'www.', '') || bare || '/products/' AS products_url
FROM shops
