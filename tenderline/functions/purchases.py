"""Purchase classification predicates and amount-based lead times."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderline import vocabulary as v
from tenderline.functions.columns import holds, is_in
from tenderline.vocabulary import MILLION


def is_special() -> Column:
    """Match contract types that require a specification instead of back-office review. Never null."""
    return holds(is_in("contract_type", v.SPECIAL_CONTRACT_TYPES))


def is_single_supplier() -> Column:
    """Match purchases whose supplier is selected without competition. Never null."""
    return F.col("placing_method").eqNullSafe(v.SINGLE_SUPPLIER)


def is_tender() -> Column:
    """Match purchases whose supplier is selected by contest or auction."""
    return is_in("placing_method", (v.CONTEST, v.AUCTION))


def ends_in_contract() -> Column:
    """Match purchases whose timeline includes a contract and its execution."""
    return is_in("placing_method", (v.CONTEST, v.AUCTION, v.SINGLE_SUPPLIER))


def has_back_office() -> Column:
    """Match purchases that require back-office review after preparation."""
    return (F.col("back_office") == 1) & ~is_special()


def needs_oversight() -> Column:
    """A single supplier on the ground that the oversight committee has to accept."""
    return is_single_supplier() & (F.col("supplier_basis") == v.OVERSIGHT_BASIS)


def is_executive_type() -> Column:
    """Match purchase types that require executive office review regardless of amount."""
    return is_in("type_group", v.EXECUTIVE_TYPE_GROUPS)


def amount_band(amount: Column) -> Column:
    """Bucket `amount` into bands 1 to 6. Upper bounds are exclusive, except for band 5."""
    return (
        F.when(amount < 3 * MILLION, 1)
        .when(amount < 10 * MILLION, 2)
        .when(amount < 50 * MILLION, 3)
        .when(amount < 100 * MILLION, 4)
        .when(amount <= 500 * MILLION, 5)
        .when(amount.isNotNull(), 6)
    )


def examination_days(amount: Column) -> Column:
    """Return the price examination lead time in working days; null if `amount` is too small to need one."""
    return F.when(amount >= 50 * MILLION, 13).when(amount >= 10 * MILLION, 7)


def notice_days(amount: Column) -> Column:
    """Return the number of working days from final approval to the tender notice."""
    return F.when((amount >= 50 * MILLION) & (amount < 100 * MILLION), 10).otherwise(6)
