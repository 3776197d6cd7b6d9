"""Business rules of the login-page experiment report, held as frozen dataclasses.

The rules are configuration: the plans take a :class:`FunnelRules` and a
:class:`ExperimentRules` so the same operators serve any funnel or experiment.
``DEFAULT_FUNNEL`` and ``DEFAULT_EXPERIMENT`` are the preset of the combined
("hybrid") login page test.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from loginlens.functions import sqltext as q

# Transitions that ask for a second factor; they count as a password submit but
# never as a success.
STEPUP = ("process_2fa", "process_stepupRequired", "process_safeRequired")


@dataclass(frozen=True)
class StepRule:
    """An event matches when its screen is one of ``states`` and its action is one of
    ``transitions`` (or matches the SQL LIKE ``pattern``); ``no_error`` additionally
    requires that the internal error code is NULL or ``'#'``."""

    name: str
    states: tuple[str, ...]
    transitions: tuple[str, ...] = ()
    pattern: str | None = None
    no_error: bool = False

    def sql(self, state: str = "state_name", transition: str = "transition_name",
            error: str = "int_error_code") -> str:
        """The rule as Spark SQL text."""
        terms = [q.in_list(state, self.states)]
        if self.pattern is not None:
            terms.append(f"{q.ident(transition)} LIKE {q.lit(self.pattern)}")
        else:
            terms.append(q.in_list(transition, self.transitions))
        if self.no_error:
            terms.append(f"({q.ident(error)} IS NULL OR {q.ident(error)} = '#')")
        return "(" + " AND ".join(terms) + ")"

    def condition(self, state: str = "state_name", transition: str = "transition_name",
                  error: str = "int_error_code") -> Column:
        return F.expr(self.sql(state, transition, error))


@dataclass(frozen=True)
class CredentialPick:
    """Credential type on the first (or last) event of a context that matches ``rule``;
    ``rule=None`` means any event."""

    column: str
    rule: StepRule | None
    last: bool = False


EMAIL_STATES = ("begin_email", "begin_phone")
PWD_STATES = ("begin_pwd", "begin_phone_pwd")

# The fifteen did-it-ever-happen steps of the login funnel.
FUNNEL_STEPS = (
    StepRule("email_shown", EMAIL_STATES, ("prepare_email", "prepare_phone")),
    StepRule("email_submit", EMAIL_STATES, ("process_email", "process_next", "process_phone")),
    StepRule("email_success", EMAIL_STATES, ("process_email", "process_next", "process_phone"),
             no_error=True),
    StepRule("pwd_shown", PWD_STATES, pattern="prepare_pwd%"),
    StepRule("pwd_submit", PWD_STATES, ("process_pwd", "process_pwd_ot", "process_phone_pwd") + STEPUP),
    StepRule("pwd_success", PWD_STATES, ("process_pwd", "process_pwd_ot", "process_phone_pwd"),
             no_error=True),
    StepRule("hybrid_shown", ("begin_hybrid_login",), ("prepare_hybrid",)),
    StepRule("hybrid_submit", ("begin_hybrid_login",), ("process_hybrid", "process_next")),
    StepRule("hybrid_success", ("begin_hybrid_login",), ("process_hybrid", "process_next"),
             no_error=True),
    StepRule("hybrid_pwd_shown", ("begin_hybrid_pwd",), ("prepare_hybrid_pwd", "prepare_hybrid_pwd_ot")),
    StepRule("hybrid_pwd_submit", ("begin_hybrid_pwd",),
             ("process_hybrid_pwd", "process_hybrid_pwd_ot") + STEPUP),
    StepRule("hybrid_pwd_success", ("begin_hybrid_pwd",), ("process_hybrid_pwd", "process_hybrid_pwd_ot"),
             no_error=True),
    StepRule("hybrid_pwd_change", ("begin_hybrid_pwd",), ("process_hybrid_pwd_not_you",)),
    StepRule("phone_email_switch", ("begin_phone",), ("prepare_email",)),
    StepRule("email_phone_switch", ("begin_email",), ("prepare_phone",)),
)

# The seven credential picks. Their rules deliberately differ from the flags above
# (the regular password render pick ignores begin_phone_pwd, the regular password
# submit pick ignores process_phone_pwd, the combined render pick uses a pattern).
CREDENTIAL_PICKS = (
    CredentialPick("hybrid_email_submit_pub_cred",
                   StepRule("hybrid_email_submit", ("begin_hybrid_login",), ("process_hybrid", "process_next"))),
    CredentialPick("hybrid_pwd_render_pub_cred",
                   StepRule("hybrid_pwd_render", ("begin_hybrid_pwd",), pattern="prepare_hybrid_pwd%")),
    CredentialPick("hybrid_pwd_submit_pub_cred",
                   StepRule("hybrid_pwd_submit", ("begin_hybrid_pwd",),
                            ("process_hybrid_pwd", "process_hybrid_pwd_ot") + STEPUP)),
    CredentialPick("regular_email_submit_pub_cred",
                   StepRule("regular_email_submit", EMAIL_STATES, ("process_email", "process_phone", "process_next"))),
    CredentialPick("regular_pwd_render_pub_cred",
                   StepRule("regular_pwd_render", ("begin_pwd",), pattern="prepare_pwd%")),
    CredentialPick("regular_pwd_submit_pub_cred",
                   StepRule("regular_pwd_submit", PWD_STATES, ("process_pwd", "process_pwd_ot") + STEPUP)),
    CredentialPick("last_pub_cred", None, last=True),
)

# Attributes collapsed per context by their greatest value.
FUNNEL_ATTRIBUTES = ("buyer_ip_country", "login_status", "buyer_id", "cust_id",
                     "browser_type", "device_type", "login_error")

# The thirteen flags that travel into the fact table (the two switch flags stop earlier).
FACT_FLAGS = tuple(s.name for s in FUNNEL_STEPS[:13])
CREDENTIAL_COLUMNS = tuple(p.column for p in CREDENTIAL_PICKS)


@dataclass(frozen=True)
class FunnelRules:
    steps: tuple[StepRule, ...] = FUNNEL_STEPS
    picks: tuple[CredentialPick, ...] = CREDENTIAL_PICKS
    attributes: tuple[str, ...] = FUNNEL_ATTRIBUTES

    def step(self, name: str) -> StepRule:
        for s in self.steps:
            if s.name == name:
                return s
        raise KeyError(name)


DEFAULT_FUNNEL = FunnelRules()


@dataclass(frozen=True)
class ExperimentRules:
    """Where the experiment ids live and how the report labels them. The ids
    themselves come from the experiment catalog table."""

    login_family: int = 37
    auth_family: int = 140
    token_family: int = 99
    feed_family: int = 23
    login_component: str = "login_ui"
    auth_component: str = "token_service"
    auth_api_fragments: tuple[str, ...] = ("/v1/oauth2/login", "/v1/oauth2/token")
    token_api_name: str = "TOKEN"
    token_ok_codes: tuple[str, ...] = ("200", "201")
    signup_feed: str = "signup_ui"
    skipped_feed_state: str = "experiment_check"
    phone_login_event: str = "phone_password_login"
    uncookied_experience: str = "Hybrid-Uncookied"
    cookied_experience: str = "Hybrid-cookied"
    # Markets are labelled by the first one, in this order, whose id is present.
    market_order: tuple[str, ...] = ("IN", "US", "DE", "GB", "AUCA", "EMEA", "LATAM", "APAC")
    # Experiment ids are matched as substrings of the first 100 characters of the list.
    id_list_length: int = 100
    official_exclusion_flags: tuple[str, ...] = (
        "test_merch_y_n", "intrnl_traffic_y_n", "rt_rp_txn_y_n", "redirect_blacklist_y_n",
        "multi_slr_unilateral_y_n", "ec_token_deduped_y_n", "noise_y_n")
    excluded_context_types: tuple[str, ...] = ("flowlogging", "WPS-Token", "Cart-ID")
    payload_keys: tuple[str, ...] = field(default=(
        "browser_type", "device_type", "buyer_id", "is_cookied", "login_status",
        "ul_process_state", "experimentation_experience", "experimentation_treatment",
        "pub_cred_type", "login_error", "tracking_hdr", "bizeventname", "user_guid_hdr",
        "user_session_guid_hdr"))


DEFAULT_EXPERIMENT = ExperimentRules()
