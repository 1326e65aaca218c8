-- The least squares line of ln(price) on ln(cost) per price list.
with points as (
    select kodpost, svss, ln(price::double) as y, ln(svss::double) as x
    from stored_prices
    join product_costs on id = product_id
    where price > 0 and svss > 0
),
lines as (
    select kodpost, regr_intercept(y, x) as intercept, regr_slope(y, x) as slope
    from points
    group by all
    having count(distinct svss) > 1
)
select
    kodpost,
    count(*) as prices,
    intercept,
    slope,
    sqrt(avg((y - intercept - slope * x) ** 2)) as rmse
from points
join lines using (kodpost)
group by all
