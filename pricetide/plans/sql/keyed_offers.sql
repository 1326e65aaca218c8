-- The offers with the keys by which they find their lists and goods.
select
    *,
    [trim(ifnull(part, ''), ' ') for part in [mask, id1, id2]] as seller,
    repeat('0', 6 - length(code)) || code as padded_code
from offers
