"""Curated tables used as input to the analysis."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from jobmarket.curation import skills as skill_steps
from jobmarket.curation import vacancies as vacancy_steps
from jobmarket.curation.vacancies import MarketDefaults
from jobmarket.functions.money import CURATED_POLICY, CurrencyPolicy
from jobmarket.operators.dictionaries import load_dictionaries
from jobmarket.sources.tables import Tables, open_folder

DICTIONARY_NAMES = (
    "category",
    "category_allow",
    "city",
    "company",
    "skill_pass1",
    "skill_pass2",
)


class CuratedTables:
    """Lazy curated views of the ``base`` tables; a report computes only the columns it uses.

    ``hand_kept`` supplies the reference tables ``dictionaries`` and ``skill_taxonomy``, and
    defaults to ``base``.

    Skills are translated in two passes, and synonyms are merged between them. Two skills that match
    only after the second pass therefore keep separate ids, and a vacancy with both counts twice.
    To merge everything, put all entries in the first pass.
    """

    def __init__(
        self,
        base: Tables,
        hand_kept: Tables | None = None,
        defaults: MarketDefaults = MarketDefaults(),
        policy: CurrencyPolicy = CURATED_POLICY,
    ) -> None:
        self.base = base
        self.hand_kept = hand_kept or base
        self.defaults = defaults
        self.policy = policy
        self.dictionaries = load_dictionaries(
            self.hand_kept.dictionaries, DICTIONARY_NAMES
        )

    @cached_property
    def labelled(self) -> DataFrame:
        """All vacancies with defaults, USD salaries, ``category_en`` and English city names."""
        filled = vacancy_steps.fill_defaults(self.base.vacancies, self.defaults)
        converted = vacancy_steps.convert_salaries(filled, self.policy)
        categorized = vacancy_steps.translate_categories(
            converted, self.dictionaries["category"]
        )
        return self.dictionaries["city"].translate(categorized, "location")

    @cached_property
    def relevant(self) -> DataFrame:
        """Vacancies in an allowlisted category, with companies and skills not yet translated."""
        return self.dictionaries["category_allow"].keep_listed(
            self.labelled, "category_en"
        )

    @cached_property
    def in_english(self) -> DataFrame:
        """Relevant vacancies with company names translated, which is sufficient for reports."""
        return self.dictionaries["company"].translate(self.relevant, "company")

    @cached_property
    def vacancies(self) -> DataFrame:
        """Fully curated vacancies. Only the second translation pass is applied to ``skills``."""
        with_salary_ranges = vacancy_steps.label_salary_ranges(self.in_english)
        return vacancy_steps.translate_skill_lists(
            with_salary_ranges, self.dictionaries["skill_pass2"]
        )

    @cached_property
    def first_pass_names(self) -> DataFrame:
        """``(id, name)`` of every stored skill after the first translation pass."""
        return self.dictionaries["skill_pass1"].translate(self.base.skills, "name")

    @cached_property
    def final_names(self) -> DataFrame:
        """``(id, name)`` of every stored skill after both translation passes."""
        return self._second_pass(self.first_pass_names)

    @cached_property
    def links(self) -> DataFrame:
        """Distinct ``(h_id, skill_id)`` links between relevant vacancies and merged skills."""
        return self.links_from(self.relevant)

    @cached_property
    def first_pass_skills(self) -> DataFrame:
        """``(id, name, n_links)`` of the merged skills linked to relevant vacancies."""
        # No need to filter orphaned links here: the inner join to skills drops their counts.
        links = skill_steps.filter_links_by_vacancies(
            self.base.vacancy_skill, self.relevant
        )
        return self._linked_skills(
            skill_steps.remap_links(links, self._canonical_ids())
        )

    @cached_property
    def second_pass_skills(self) -> DataFrame:
        return self._second_pass(self.first_pass_skills)

    @cached_property
    def skills(self) -> DataFrame:
        """Fully curated skills as ``(id, name, n_links, skill_type)``."""
        return skill_steps.classify(
            self.second_pass_skills, self.hand_kept.skill_taxonomy
        )

    def links_from(self, relevant_vacancies: DataFrame) -> DataFrame:
        """Compute ``links`` from a materialized copy of the relevant vacancies."""
        links = skill_steps.filter_links_by_vacancies(
            self.base.vacancy_skill, relevant_vacancies
        )
        return skill_steps.resolve_links(links, self._canonical_ids())

    def skills_of(self, links: DataFrame) -> DataFrame:
        """Compute ``skills`` from a materialized copy of ``links`` instead of the base tables."""
        translated = self._second_pass(self._linked_skills(links))
        return skill_steps.classify(translated, self.hand_kept.skill_taxonomy)

    def _second_pass(self, skills: DataFrame) -> DataFrame:
        return self.dictionaries["skill_pass2"].translate(skills, "name")

    def _linked_skills(self, links: DataFrame) -> DataFrame:
        return skill_steps.get_linked_skills(
            skill_steps.deduplicate_skills(self.first_pass_names), links
        )

    def _canonical_ids(self) -> DataFrame:
        return skill_steps.add_canonical_ids(self.first_pass_names)


def curate_folder(spark: SparkSession, data_dir: str) -> CuratedTables:
    """Build curated tables from a directory containing both warehouse and reference tables."""
    return CuratedTables(open_folder(spark, data_dir))
