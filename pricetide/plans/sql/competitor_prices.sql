-- Each competitor's lowest positive stored price per day and product.
select dateprice, product_id, idrival, min(price) as price
from stored_prices
join price_lists using (kodpost)
where price > 0 and idrival is not null
group by all
