-- The offers' quantities under the key of the stock store.
select
    o.run_at,
    o.dateprice as datestock,
    l.idrival,
    l.idrivalfilial,
    o.product_id as af_prodid,
    o.producer_id as af_mfid,
    o.qnt
from offers o
join feed_formats using (mask, id1, id2)
join price_lists l using (kodpost)
where o.product_id is not null and o.producer_id is not null and o.qnt is not null
    and l.idrival is not null and l.idrivalfilial is not null
