-- The periods in which a list's price of a product did not change.
with numbered as (
    select
        *,
        row_number() over (partition by kodpost, product_id order by dateprice)
        - row_number() over (partition by kodpost, product_id, price order by dateprice) as island
    from stored_prices
    where price is not null
)
select
    kodpost,
    product_id,
    min(dateprice) as valid_from,
    max(dateprice) as last_seen,
    lead(min(dateprice)) over series as valid_to,
    count(*) as days_seen,
    price,
    price::decimal(19, 2) - lag(price) over series as price_change
from numbered
group by kodpost, product_id, price, island
window series as (partition by kodpost, product_id order by min(dateprice))
