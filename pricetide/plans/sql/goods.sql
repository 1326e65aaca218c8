-- The products that are sold, with their cost.
select p.id, p.code, c.svss
from products p
left join product_costs c using (id)
where p.prod_class = 14745601 and p.prod_type = 14745601
