-- needs: order_facts
SELECT * FROM order_facts WHERE actual_weight < 67
