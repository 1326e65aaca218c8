-- Each competitor's weekly geometric mean ratio to the lowest price on the market.
-- uses: competitor_prices
select
    idrival,
    date_trunc('week', dateprice)::date as week_start,
    count(*) as quotes,
    count(*) filter (price = lowest) as wins,
    geomean(price::double / lowest::double) as price_index
from competitor_prices
join (
    select dateprice, product_id, min(price) as lowest
    from competitor_prices
    group by all
    having count(*) > 1
) using (dateprice, product_id)
group by 1, 2
