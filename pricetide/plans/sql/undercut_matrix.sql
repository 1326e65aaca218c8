-- How every two competitors compare on the days and products that both priced.
-- uses: competitor_prices
select
    a.idrival as idrival_a,
    b.idrival as idrival_b,
    count(*) as shared,
    count(*) filter (a.price < b.price) as a_cheaper,
    count(*) filter (a.price > b.price) as b_cheaper,
    count(*) filter (a.price = b.price) as same_price,
    geomean(a.price::double / b.price::double) as price_ratio
from competitor_prices a
join competitor_prices b using (dateprice, product_id)
where a.idrival < b.idrival
group by 1, 2
