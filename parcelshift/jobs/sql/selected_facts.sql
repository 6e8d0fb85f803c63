-- The facts that a study uses: by default all, on invoiced costs.
-- needs: order_facts
SELECT * FROM order_facts
