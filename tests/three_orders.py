"""Synthetic test data for three orders whose costs can be calculated by hand."""

from datetime import date, datetime

from tests.tables import make_eligible_locations

PLACED = datetime(2023, 9, 3, 8)
SHIPPED = date(2023, 9, 4)


def make_shipment_line(tracking_number, order_id, carrier_code, quantity):
    return dict(
        shipment_tracking_number=tracking_number,
        order_id=order_id,
        carrier_code=carrier_code,
        shipment_quantity=quantity,
        product_part_number=1,
        order_placed_dttm=PLACED,
        ffmcenter_name="DGWD1 ",
        cartonization_flag=True,
        product_company_description="Core",
    )


def prediction(tracking_number, carrier_code, **values):
    return dict(
        tracking_number=tracking_number,
        carrier=carrier_code,
        fc="DGWD1",
        segment="Retail",
        ship_date=SHIPPED,
        **values
    )


def make_fedex_line(**values):
    return dict(
        shipment_tracking_number="F",
        order_placed_dttm=PLACED,
        bill_to_account="A1",
        **values
    )


def make_ontrac_line(tracking_number, amount, invoice_date=SHIPPED):
    return dict(
        shipment_tracking_number=tracking_number,
        ground_service_charge_cost=amount,
        invoice_date=invoice_date,
    )


# Order 1 has an invoiced FedEx package and an uninvoiced OnTrac one. Orders 2 and 3 have one OnTrac package each.
TABLES = dict(
    locations=make_eligible_locations("DGWD1"),
    products=[dict(product_part_number=1)],
    order_items=[
        dict(
            order_id=order_id,
            batch_id=9,
            batch_dttm=datetime(2023, 9, 3, 16),
            itemtype="NORMAL",
            partnumber=1,
        )
        for order_id in (1, 2, 3)
    ],
    shipment_lines=[
        make_shipment_line("F", 1, "FDXGD", 2),
        make_shipment_line("O1", 1, "ONTRGD", 3),
        make_shipment_line("O2", 2, "ONTRGD", 1),
        make_shipment_line("O3", 3, "ONTRGD", 1),
    ],
    fedex_invoices=[
        make_fedex_line(freight_amt=3.0),
        make_fedex_line(
            freight_amt=10.0,
            fuel_surcharge_amount=1.0,
            residential_delivery_amount=2.0,
            earned_discount=-1.0,
            miscellaneous_service_charge1_code_key=2869,
            miscellaneous1_amount=4.0,
            bill_weight=12.0,
            original_weight=10.0,
            package_length=12.0,
            package_width=10.0,
            package_height=8.0,
        ),
    ],
    ontrac_invoices=[
        make_ontrac_line("F", 99.0),
        make_ontrac_line("O2", 7.0),
        make_ontrac_line("O3", 7.0),
    ],
    predicted_costs=[
        prediction(
            "F",
            "FDXGD",
            base_rate=9.0,
            fuel=1.0,
            ship_zone=4,
            actual_weight=9.0,
            oversize_flag=1,
        ),
        prediction(
            "O1",
            "ONTRGD",
            base_rate=6.0,
            fuel=0.5,
            handling_weight_amt=1.0,
            ship_zone=2,
            actual_weight=4.0,
        ),
        prediction("O2", "ONTRGD", base_rate=6.0),
        prediction("O3", "ONTRGD", base_rate=6.0),
        prediction("O3", "ONTRGD", base_rate=8.0),
    ],
)
