-- The price store after each run is published alone, with the run that set each price.
-- uses: accepted_prices
select dateprice, kodpost, product_id, price, run as set_at
from (from stored_prices union all by name from accepted_prices where run is not null)
qualify 1 = row_number() over (
    partition by dateprice, kodpost, product_id order by price nulls last, run nulls first
)
