-- The range of competitors' prices per day and product, once the offers are published.
-- uses: published_prices
select
    dateprice,
    product_id,
    count(*) as competitors,
    min(price) as min_price,
    median(price::double) as median_price,
    max(price) as max_price,
    first(idrival order by price, idrival) as cheapest_idrival
from (
    select dateprice, product_id, idrival, min(price) as price
    from published_prices
    join price_lists using (kodpost)
    where price > 0 and idrival is not null
    group by all
)
group by all
