-- Each list's last price per product on 2024-03-25, once the offers are published.
-- uses: published_prices, published_freshness
select
    kodpost, product_id, dateprice, price,
    (date '2024-03-25' - dateprice)::int as age_days,
    lag(price) over series as previous_price,
    lastupd as list_lastupd
from published_prices
left join published_freshness using (kodpost)
where price is not null and dateprice <= date '2024-03-25'
window series as (partition by kodpost, product_id order by dateprice)
qualify lead(dateprice) over series is null
