"""Control totals of order lines, some of which disagree about their order."""

from decimal import Decimal

from starwright.plans.warehouse import control_totals, order_totals

# Made-up lines: order 2 names two customers and two freights, order 3 has no freight and no employee.
LINES = [(1, 7, "A", 1, "10", 2, "5"), (1, 8, "A", 1, "1", 1, "5"), (2, 7, "A", 1, "2", 1, "3"), (2, 9, "B", 1, "2", 1, "4"), (3, 9, "B", None, "4", 1, None)]


def test_freight_and_orders_count_once_whatever_their_lines_name(spark):
    rows = [(o, p, c, e, Decimal(price), n, Decimal(0), f and Decimal(f)) for o, p, c, e, price, n, f in LINES]
    lines = spark.createDataFrame(
        rows, "order_id long, product_id long, customer_id string, employee_id long, unit_price decimal(19,4), quantity int, "
        "discount decimal(5,4), freight decimal(19,4)")
    orders = order_totals(lines, "customer_id", "employee_id")
    assert orders.count() == 4
    assert {r.measure: r.value for r in control_totals(orders, lines).collect()} == {
        "revenue": 29.0, "freight": 9.0, "orders": 3.0, "lines": 5.0, "products": 3.0, "customers": 2.0, "employees": 1.0}
