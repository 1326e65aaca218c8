-- The tier and the allowed range of prices of each non-zero cost.
select
    id,
    svss,
    case when svss <= 50 then 1 when svss <= 250 then 2 when svss <= 1000 then 3 else 4 end as tier,
    svss::decimal(30, 2) * [0.83, 0.83, 0.87, 0.91][tier] as low,
    svss::decimal(30, 2) * [6.00, 2.00, 1.90, 1.80][tier] as high
from product_costs
where svss <> 0
